WITH candles AS (
    SELECT * FROM {{price_candles}} WHERE seconds = 60
), grid AS (
    SELECT pair, unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS window_start
    FROM candles GROUP BY pair
), filled AS (
    SELECT grid.*, open, high, low, close, ticks, grid.window_start = candles.window_start AS is_quoted
    FROM grid ASOF JOIN candles ON grid.pair = candles.pair AND grid.window_start >= candles.window_start
)
SELECT pair, window_start, if(is_quoted, open, close) AS open, if(is_quoted, high, close) AS high,
       if(is_quoted, low, close) AS low, close, if(is_quoted, ticks, 0) AS ticks
FROM filled
