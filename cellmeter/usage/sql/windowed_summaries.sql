SELECT window_seconds,
       time_bucket(to_seconds(window_seconds), event_ts::TIMESTAMP, TIMESTAMP '1970-01-01') AS window_start,
       msisdn,
       count(*) FILTER (cdr_type = 'voice') AS voice_count,
       coalesce(sum(duration_sec) FILTER (cdr_type = 'voice'), 0)::BIGINT AS voice_seconds,
       coalesce(sum(bytes) FILTER (cdr_type = 'data'), 0)::BIGINT AS data_bytes,
       count(*) AS total_records
FROM (SELECT *, unnest([900, 1800, 3600]) AS window_seconds FROM cdr_events)
GROUP BY ALL
