-- Sessions in the rows of sightings, whose max_gap is in seconds or null for no limit.
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY event_ts NULLS FIRST, tower_id NULLS FIRST) AS row_no,
           floor(epoch_us(event_ts) / 1e6) AS whole_seconds
    FROM sightings
), flagged AS (
    SELECT *, lag(tower_id) OVER in_order IS NULL OR tower_id <> lag(tower_id) OVER in_order
                  OR whole_seconds - lag(whole_seconds) OVER in_order > max_gap AS starts_run
    FROM ordered
    WINDOW in_order AS (PARTITION BY msisdn ORDER BY row_no)
), numbered AS (
    SELECT *, (sum(if(starts_run, 1, 0)) OVER (PARTITION BY msisdn ORDER BY row_no))::BIGINT AS run_id
    FROM flagged
)
SELECT msisdn, run_id, tower_id, count(*) AS interactions,
       min(event_ts)::TIMESTAMP AS session_start, max(event_ts)::TIMESTAMP AS session_end
FROM numbered
GROUP BY ALL
HAVING interactions >= 3
