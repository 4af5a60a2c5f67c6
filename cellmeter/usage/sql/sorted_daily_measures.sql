-- The values whose quantiles are estimated.
WITH measured AS (
    SELECT *, CASE cdr_type WHEN 'voice' THEN duration_sec WHEN 'data' THEN bytes END AS measure FROM cdr_events
)
SELECT event_ts::DATE AS event_date, cdr_type, list_sort(list(measure)) AS measures
FROM measured
WHERE event_ts IS NOT NULL AND measure IS NOT NULL
GROUP BY ALL
