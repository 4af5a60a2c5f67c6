WITH placed AS (
    SELECT DISTINCT msisdn, event_ts::TIMESTAMP AS began, duration_sec
    FROM cdr_events
    WHERE cdr_type = 'voice' AND msisdn <> '' AND event_ts IS NOT NULL AND duration_sec > 0
), judged AS (
    SELECT *, began < max(began + to_seconds(duration_sec)) OVER (
               PARTITION BY msisdn ORDER BY began, duration_sec ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_overlap
    FROM placed
)
SELECT msisdn, count(*) AS calls, count(*) FILTER (is_overlap) AS overlapping_calls,
       min(began) FILTER (is_overlap) AS first_overlap_ts, max(began) FILTER (is_overlap) AS last_overlap_ts
FROM judged
GROUP BY ALL
HAVING overlapping_calls > 0
