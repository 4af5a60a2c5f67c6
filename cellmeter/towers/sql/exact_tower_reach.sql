-- The counts that the tower reach query estimates.
WITH seen AS (
    SELECT DISTINCT tower_id, event_ts::DATE AS event_date, msisdn
    FROM cdr_events
    WHERE msisdn <> '' AND tower_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT DISTINCT tower_id, event_date,
       count(*) OVER (PARTITION BY tower_id, event_date) AS day_subscribers,
       count(DISTINCT msisdn) OVER last_week AS week_subscribers
FROM seen
WINDOW last_week AS (PARTITION BY tower_id ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING)
