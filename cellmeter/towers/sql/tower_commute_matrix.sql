WITH habits AS (
    SELECT msisdn, tower_id,
           count(DISTINCT event_ts::DATE) FILTER (hour(event_ts) NOT BETWEEN 6 AND 19) AS nights,
           count(DISTINCT event_ts::DATE) FILTER (hour(event_ts) BETWEEN 9 AND 16 AND isodow(event_ts) <= 5) AS workdays
    FROM cdr_events
    WHERE msisdn <> '' AND tower_id IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT first(tower_id ORDER BY nights DESC, tower_id) FILTER (nights > 0) AS night_tower,
           first(tower_id ORDER BY workdays DESC, tower_id) FILTER (workdays > 0) AS work_tower
    FROM habits
    GROUP BY msisdn
)
SELECT *, count(*) AS subscribers FROM usual WHERE coalesce(night_tower, work_tower) IS NOT NULL GROUP BY ALL
