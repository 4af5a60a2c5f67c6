WITH calls AS (
    SELECT tower_id, time_bucket(INTERVAL 1 SECOND, began) AS began, time_bucket(INTERVAL 1 SECOND, ended) AS ended
    FROM {{carried_calls}}
), hourly AS (
    SELECT tower_id, hour_start,
           sum(epoch(least(ended, hour_start + INTERVAL 1 HOUR)) - epoch(greatest(began, hour_start)))::BIGINT AS carried
    FROM (SELECT *, unnest(range(time_bucket(INTERVAL 1 HOUR, began), ended, INTERVAL 1 HOUR)) AS hour_start FROM calls)
    GROUP BY ALL
)
SELECT tower_id, hour_start::DATE AS load_date, hour_start AS busy_hour, carried AS busy_seconds, carried / 3600 AS erlangs,
       (sum(carried) OVER (PARTITION BY tower_id, load_date))::BIGINT AS day_seconds
FROM hourly
QUALIFY row_number() OVER (PARTITION BY tower_id, load_date ORDER BY carried DESC, hour_start) = 1
