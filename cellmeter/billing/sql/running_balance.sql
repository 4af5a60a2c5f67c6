SELECT msisdn, hour_start,
       sum(units) / 3e9 AS hour_cost_zar,
       sum(seconds)::BIGINT AS hour_voice_seconds,
       sum(volume)::BIGINT AS hour_data_bytes,
       sum(sum(units)) OVER (PARTITION BY msisdn ORDER BY hour_start NULLS FIRST) / 3e9 AS running_balance_zar
FROM {{costed_usage}}
GROUP BY msisdn, hour_start
