-- The subscriber-days that get an anomaly score.
SELECT msisdn, event_ts::DATE AS event_date, count(*) AS records
FROM cdr_events
WHERE msisdn <> '' AND event_ts IS NOT NULL
GROUP BY ALL
