WITH RECURSIVE voters AS MATERIALIZED (
    SELECT DISTINCT src, unnest([src, dst]) AS dst FROM {{mutual_links}}
), labelled(iteration, msisdn, community_id) AS (
    SELECT DISTINCT 0, src, src FROM voters
    UNION ALL
    SELECT iteration + 1, dst, community_id
    FROM labelled JOIN voters ON src = msisdn
    WHERE iteration < 10
    GROUP BY iteration, dst, community_id
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, community_id) = 1
)
SELECT msisdn, community_id, count(*) OVER (PARTITION BY community_id) AS community_size
FROM labelled
WHERE iteration = 10
