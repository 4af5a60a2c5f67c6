WITH sites AS (
    SELECT coalesce(other_meta['data_type'], 'unknown') AS data_type,
           regexp_replace(regexp_extract(lower(other_meta['website_url']), '^https?://([^/?#:]*)', 1), '^www\.', '') AS host,
           coalesce(sum(bytes), 0)::BIGINT AS total_bytes, count(*) AS records, count(DISTINCT msisdn) AS subscribers
    FROM cdr_events
    WHERE cdr_type = 'data' AND host <> ''
    GROUP BY ALL
)
SELECT data_type, (row_number() OVER (PARTITION BY data_type ORDER BY total_bytes DESC, host))::INT AS site_rank,
       host, total_bytes, records, subscribers
FROM sites
QUALIFY site_rank <= 10
