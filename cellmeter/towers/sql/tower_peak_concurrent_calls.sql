WITH calls AS {{carried_calls}}, instants AS (
    SELECT tower_id, instant, count(*) AS active
    FROM (SELECT DISTINCT tower_id, began AS instant FROM calls) JOIN calls USING (tower_id)
    WHERE began <= instant AND instant < ended
    GROUP BY ALL
)
SELECT tower_id, calls, active AS peak_calls, instant AS peak_ts
FROM instants JOIN (SELECT tower_id, count(*) AS calls FROM calls GROUP BY ALL) USING (tower_id)
QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY active DESC, instant) = 1
