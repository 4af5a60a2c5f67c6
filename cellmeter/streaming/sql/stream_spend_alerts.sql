WITH balances AS (
    SELECT msisdn, event_ts, sum(units) OVER (PARTITION BY msisdn ORDER BY event_ts) AS balance
    FROM {{costed_usage}}
    WHERE msisdn <> '' AND event_ts IS NOT NULL
)
SELECT msisdn, limit_zar, min(event_ts) AS reached_at, first(balance ORDER BY event_ts) / 3e9 AS balance_zar
FROM (SELECT *, unnest([50, 200, 1000]) AS limit_zar FROM balances)
WHERE balance >= limit_zar * 3000000000
GROUP BY ALL
