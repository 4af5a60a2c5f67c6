-- The usage profiles by which subscribers are segmented.
SELECT msisdn, count(*), count(*) FILTER (cdr_type = 'voice') / count(*),
       count(*) FILTER (cdr_type = 'data') / count(*),
       count(*) FILTER (hour(event_ts) < 6) / count(*),
       coalesce(avg(duration_sec) FILTER (cdr_type = 'voice' AND duration_sec > 0), 0),
       coalesce(avg(bytes) FILTER (cdr_type = 'data' AND bytes > 0), 0)
FROM cdr_events WHERE msisdn <> '' AND event_ts IS NOT NULL GROUP BY ALL
