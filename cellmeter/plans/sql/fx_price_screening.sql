WITH quotes AS (
    SELECT DISTINCT pair, ts, price FROM fx_prices WHERE pair IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0
), medians AS (
    SELECT *, quantile_disc(price, 0.5) OVER (
        PARTITION BY pair ORDER BY ts, price ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING) AS local_median
    FROM quotes
)
SELECT pair, ts, price, volume, local_median,
       CASE WHEN pair IS NULL OR ts IS NULL THEN 'incomplete'
            WHEN local_median IS NULL THEN 'bad_price'
            WHEN price > 2 * local_median OR price < local_median / 2 THEN 'spike' ELSE 'accepted' END AS status
FROM fx_prices LEFT JOIN medians USING (pair, ts, price)
