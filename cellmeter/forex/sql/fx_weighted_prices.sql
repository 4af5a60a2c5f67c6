WITH held AS (
    SELECT *, date_trunc('hour', ts) AS hour_start,
           epoch_us(coalesce(lead(ts) OVER (PARTITION BY pair, hour_start ORDER BY ts, price), hour_start + INTERVAL 1 HOUR))
               - epoch_us(ts) AS held_us,
           if(isfinite(volume) AND volume > 0, volume, NULL) AS weight
    FROM {{finite_prices}}
)
SELECT pair, hour_start, count(*) AS ticks, sum(price * weight) / sum(weight) AS vwap,
       sum(price * held_us) / sum(held_us) AS twap
FROM held
GROUP BY ALL
