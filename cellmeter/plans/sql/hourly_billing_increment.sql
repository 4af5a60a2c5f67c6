SELECT msisdn, hour_start, sum(units) / 3e9 AS hour_cost_zar,
       sum(if(hour_start < DATE '2024-03-01', sum(units), 0)) OVER (PARTITION BY msisdn) / 3e9 AS opening_balance_zar,
       sum(sum(units)) OVER (PARTITION BY msisdn ORDER BY hour_start) / 3e9 AS running_balance_zar
FROM {{costed_usage}}
WHERE msisdn IS NOT NULL AND event_ts IS NOT NULL
GROUP BY msisdn, hour_start
QUALIFY hour_start >= DATE '2024-03-01'
