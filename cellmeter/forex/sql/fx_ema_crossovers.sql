SELECT pair, window_start,
       CASE WHEN ema8 - ema21 > 1e-9 * abs(ema21) THEN 'up' WHEN ema21 - ema8 > 1e-9 * abs(ema21) THEN 'down' END AS direction,
       open, ema8, ema21
FROM {{indicators}}
WHERE direction IS NOT NULL
QUALIFY direction <> lag(direction) OVER (PARTITION BY pair ORDER BY window_start)
