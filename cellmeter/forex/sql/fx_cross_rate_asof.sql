WITH quotes AS (
    SELECT pair, ts, max(price) AS price FROM {{finite_prices}} WHERE pair IN ('VELQOR', 'QORZAR') AND price > 0 GROUP BY ALL
)
SELECT times.ts, vel.ts AS velqor_ts, vel.price AS velqor_rate, qor.ts AS qorzar_ts, qor.price AS qorzar_rate,
       vel.price * qor.price AS velzar_rate
FROM (SELECT DISTINCT ts FROM quotes) times
ASOF JOIN (FROM quotes WHERE pair = 'VELQOR') vel ON times.ts >= vel.ts
ASOF JOIN (FROM quotes WHERE pair = 'QORZAR') qor ON times.ts >= qor.ts
