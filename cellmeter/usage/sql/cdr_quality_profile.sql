SELECT event_ts::DATE AS event_date,
       count(*) AS records,
       count(*) FILTER (msisdn IS NULL OR msisdn = '') AS no_msisdn,
       count(*) FILTER (NOT regexp_full_match(msisdn, '[0-9]*')) AS odd_msisdn,
       count(*) FILTER (tower_id IS NULL OR tower_id = '') AS no_tower,
       count(*) FILTER (cdr_type IS NULL OR cdr_type NOT IN ('voice', 'data', 'sms')) AS unknown_type,
       count(*) FILTER (cdr_type = 'voice' AND duration_sec IS NULL OR cdr_type = 'data' AND bytes IS NULL) AS no_measure,
       count(*) FILTER (cdr_type = 'voice' AND duration_sec < 0 OR cdr_type = 'data' AND bytes < 0) AS negative_measure,
       count(*) - count(DISTINCT row(event_ts, msisdn, cdr_type)) AS repeated
FROM cdr_events
GROUP BY ALL
