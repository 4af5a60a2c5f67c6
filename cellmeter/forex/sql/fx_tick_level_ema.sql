-- A price 1,000 steps back weighs less than 1e-41 in either average.
WITH ticks AS (
    SELECT pair, row_number() OVER (PARTITION BY pair ORDER BY ts, price) AS tick_no, ts, price FROM {{finite_prices}}
)
SELECT * EXCLUDE (prices),
       list_reduce(prices, lambda ema, x: 2 / 9 * x + (1 - 2 / 9) * ema) AS ema8,
       list_reduce(prices, lambda ema, x: 2 / 22 * x + (1 - 2 / 22) * ema) AS ema21
FROM (SELECT *, list(price) OVER (PARTITION BY pair ORDER BY tick_no ROWS 1000 PRECEDING) AS prices FROM ticks)
