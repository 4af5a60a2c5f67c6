SELECT 'tower_sessions' AS dataset, msisdn, session_start AS start_ts, session_end AS end_ts, run_id, tower_id,
       interactions AS records
FROM {{tower_sessions}}
UNION ALL BY NAME
SELECT CASE window_seconds WHEN 900 THEN 'summary_15m' WHEN 1800 THEN 'summary_30m' ELSE 'summary_1h' END AS dataset,
       msisdn, window_start AS start_ts, total_records AS records, voice_count, voice_seconds, data_bytes
FROM {{windowed_summaries}}
