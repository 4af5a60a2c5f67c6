WITH bill AS (
    SELECT * FROM {{running_balance}} WHERE msisdn IS NOT NULL AND hour_start IS NOT NULL
), quotes AS (
    SELECT pair, ts::TIMESTAMP AS ts, max(price) AS price
    FROM fx_prices WHERE isfinite(price) AND price > 0 AND ts IS NOT NULL GROUP BY ALL
)
SELECT msisdn, hour_start, hour_cost_zar AS cost_zar, qor.price AS qorzar_rate, vel.price AS velqor_rate,
       hour_cost_zar / qor.price AS cost_qor, hour_cost_zar / qor.price / vel.price AS cost_vel
FROM bill
ASOF LEFT JOIN (FROM quotes WHERE pair = 'QORZAR') qor ON hour_start + INTERVAL 1 HOUR > qor.ts
ASOF LEFT JOIN (FROM quotes WHERE pair = 'VELQOR') vel ON hour_start + INTERVAL 1 HOUR > vel.ts
