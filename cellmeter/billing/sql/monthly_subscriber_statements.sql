WITH months AS (
    SELECT msisdn, date_trunc('month', event_ts)::DATE AS month_start,
           coalesce(sum(seconds), 0) AS voice_seconds, coalesce(sum(volume), 0) AS data_bytes
    FROM {{costed_usage}}
    WHERE msisdn <> '' AND event_ts IS NOT NULL
    GROUP BY ALL
), cents AS (
    SELECT *,
           sign(voice_seconds) * ((abs(voice_seconds) * 100 + 30) // 60) AS voice,
           sign(data_bytes) * ((abs(data_bytes) * 49 + 5000000) // 10000000) AS data
    FROM months
)
SELECT msisdn, month_start, account_id, email,
       voice_seconds::BIGINT AS voice_seconds, data_bytes::BIGINT AS data_bytes,
       (voice * 0.01)::DECIMAL(20, 2) AS voice_zar,
       (data * 0.01)::DECIMAL(20, 2) AS data_zar,
       ((sum(voice + data) OVER so_far - voice - data) * 0.01)::DECIMAL(20, 2) AS opening_zar,
       (sum(voice + data) OVER so_far * 0.01)::DECIMAL(20, 2) AS closing_zar
FROM cents LEFT JOIN {{number_owners}} owners USING (msisdn)
WINDOW so_far AS (PARTITION BY msisdn ORDER BY month_start)
