-- The load in every hour that is forecast.
WITH towers AS (
    SELECT DISTINCT tower_id FROM cdr_events
    WHERE tower_id IS NOT NULL AND event_ts >= '2024-02-19' AND event_ts < '2024-03-01'),
hours AS (
    SELECT *, TIMESTAMP '2024-03-01' + to_hours(unnest(range(72))) AS hour_start FROM towers),
records AS (
    SELECT tower_id, date_trunc('hour', event_ts::TIMESTAMP) AS hour_start, event_ts
    FROM cdr_events)
SELECT tower_id, hour_start, count(event_ts)
FROM hours LEFT JOIN records USING (tower_id, hour_start) GROUP BY ALL
