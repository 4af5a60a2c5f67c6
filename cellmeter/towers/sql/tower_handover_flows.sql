WITH sightings AS (
    SELECT DISTINCT msisdn, event_ts, tower_id, floor(epoch_us(event_ts) / 1e6) AS whole_seconds
    FROM cdr_events
    WHERE msisdn <> '' AND event_ts IS NOT NULL AND tower_id IS NOT NULL
), moved AS (
    SELECT msisdn, tower_id AS from_tower, lead(tower_id) OVER in_order AS to_tower,
           lead(tower_id, 2) OVER in_order = tower_id
               AND lead(whole_seconds, 2) OVER in_order - lead(whole_seconds) OVER in_order <= 1800 AS is_bounce
    FROM sightings
    WINDOW in_order AS (PARTITION BY msisdn ORDER BY event_ts, tower_id)
    QUALIFY from_tower <> to_tower AND lead(whole_seconds) OVER in_order - whole_seconds <= 1800
)
SELECT from_tower, to_tower, count(*) AS moves, count(*) FILTER (is_bounce) AS bounces,
       count(DISTINCT msisdn) AS subscribers, count(*) / sum(count(*)) OVER (PARTITION BY from_tower) AS share
FROM moved
GROUP BY from_tower, to_tower
