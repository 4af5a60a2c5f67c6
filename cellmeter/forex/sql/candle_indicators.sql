-- Indicators of the rows of candles. A value 1,000 steps back weighs less than 1e-41 in either average.
WITH ranges AS (
    SELECT *, list(open) OVER (in_order ROWS 1000 PRECEDING) AS opens,
           greatest(high - low, abs(high - lag(close) OVER in_order), abs(low - lag(close) OVER in_order)) AS true_range
    FROM candles
    WINDOW in_order AS (PARTITION BY pair ORDER BY window_start)
)
SELECT pair, window_start, open, high, low, close, volume,
       list_reduce(opens, lambda ema, x: 2 / 9 * x + (1 - 2 / 9) * ema) AS ema8,
       list_reduce(opens, lambda ema, x: 2 / 22 * x + (1 - 2 / 22) * ema) AS ema21,
       avg(true_range) OVER (PARTITION BY pair ORDER BY window_start ROWS 7 PRECEDING) AS atr8,
       avg(true_range) OVER (PARTITION BY pair ORDER BY window_start ROWS 20 PRECEDING) AS atr21
FROM ranges
