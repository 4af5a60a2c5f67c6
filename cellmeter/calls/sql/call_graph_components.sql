WITH RECURSIVE links AS MATERIALIZED {{mutual_links}}, reachable(msisdn, other) AS (
    SELECT src, src FROM links
    UNION
    SELECT msisdn, dst FROM reachable JOIN links ON src = other
)
SELECT msisdn, min(other) AS component_id, count(*) AS component_size FROM reachable GROUP BY ALL
