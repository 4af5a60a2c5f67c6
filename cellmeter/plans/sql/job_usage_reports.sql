WITH parsed AS (
    SELECT *,
           if(regexp_full_match(start_time, '[0-9]{14}'), try_strptime(start_time, '%Y%m%d%H%M%S'), NULL) AS start_ts,
           if(regexp_full_match(end_time, '[0-9]{14}'), try_strptime(end_time, '%Y%m%d%H%M%S'), NULL) AS end_ts,
           CASE WHEN (msisdn <> '' AND start_time <> '' AND end_time <> '') IS NOT TRUE
                    THEN 'Missing required parameters: msisdn, start_time, end_time'
                WHEN (year(start_ts) > 0 AND year(end_ts) > 0) IS NOT TRUE THEN 'Invalid datetime format. Use YYYYMMDDhhmmss'
                WHEN start_ts > end_ts THEN 'start_time must be before end_time' END AS fault
    FROM usage_requests
), entries AS (
    SELECT msisdn, usage_date, usage_type, lower(usage_type) IN ('voice', 'video_call') AS is_call,
           struct_pack(
               category := if(is_call, 'call', 'data'),
               usage_type := usage_type,
               total := if(is_call, coalesce(total_call_seconds, 0), coalesce(total_up_bytes, 0) + coalesce(total_down_bytes, 0)),
               measure := if(is_call, 'seconds', 'bytes'),
               start_time := strftime(usage_date, '%Y-%m-%d 00:00:00')) AS entry
    FROM daily_usage_store
), answers AS (
    SELECT request_id, list(entry ORDER BY usage_date, usage_type) AS found
    FROM parsed JOIN entries USING (msisdn)
    WHERE usage_date BETWEEN start_ts::DATE AND end_ts::DATE
    GROUP BY ALL
)
SELECT request_id, msisdn, start_time, end_time, if(fault IS NULL, 200, 400) AS status, fault AS error,
       CASE WHEN fault IS NULL THEN coalesce(found, []) END AS usage, len(usage)::INT AS usage_count
FROM parsed LEFT JOIN answers USING (request_id)
