WITH received AS {{daily_usage}}, changed AS (
    SELECT msisdn, usage_date, usage_type,
           received.total_up_bytes + coalesce(kept.total_up_bytes, 0) AS total_up_bytes,
           received.total_down_bytes + coalesce(kept.total_down_bytes, 0) AS total_down_bytes,
           received.total_call_seconds + coalesce(kept.total_call_seconds, 0) AS total_call_seconds,
           if(kept.msisdn IS NULL, 'inserted', 'updated') AS merge_action
    FROM received LEFT JOIN daily_usage_store kept USING (msisdn, usage_date, usage_type)
)
SELECT * EXCLUDE (last_updated), 'unchanged' AS merge_action
FROM daily_usage_store ANTI JOIN received USING (msisdn, usage_date, usage_type)
UNION ALL BY NAME
SELECT *, (total_up_bytes + total_down_bytes) / pow(1024, 3) * 49 AS data_cost, total_call_seconds / 60 AS voice_cost
FROM changed
