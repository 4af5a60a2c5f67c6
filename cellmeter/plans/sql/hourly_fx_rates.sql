SELECT date_trunc('hour', ts) AS hour_start,
       last(price ORDER BY ts, price) FILTER (pair = 'QORZAR') AS qorzar_rate,
       last(price ORDER BY ts, price) FILTER (pair = 'VELQOR') AS velqor_rate
FROM {{finite_prices}}
WHERE pair IN ('QORZAR', 'VELQOR')
GROUP BY ALL
