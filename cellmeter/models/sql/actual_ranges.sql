-- The range of every candle that is forecast, and of the one before it.
SELECT pair, date_trunc('hour', ts) AS window_start,
       (max(price) - min(price)) / min(price) AS actual,
       lag(actual) OVER (PARTITION BY pair ORDER BY window_start) AS previous
FROM {{finite_prices}} WHERE price > 0 GROUP BY pair, window_start
QUALIFY previous IS NOT NULL AND window_start >= '2024-03-01'
