SELECT event_ts::DATE AS usage_date,
       (row_number() OVER (PARTITION BY usage_date ORDER BY sum(units) DESC, msisdn))::INT AS spend_rank,
       msisdn,
       sum(units) / 3e9 AS spend_zar,
       sum(units) / nullif(sum(sum(units)) OVER (PARTITION BY usage_date), 0) AS day_share
FROM {{costed_usage}}
WHERE msisdn <> '' AND event_ts IS NOT NULL
GROUP BY usage_date, msisdn
QUALIFY spend_rank <= 10
