-- Who was active before the cutoff, and whether they then fell silent.
SELECT msisdn, (max(event_ts) FILTER (event_ts < '2024-03-01'))::TIMESTAMP AS last_seen,
       max(event_ts) < '2024-03-01'
FROM cdr_events WHERE msisdn <> '' AND event_ts < '2024-03-04'
GROUP BY ALL HAVING last_seen >= '2024-02-23'
