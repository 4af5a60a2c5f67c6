WITH candles AS (SELECT * FROM {{tick_candles}} WHERE unit = 'hour')
SELECT * FROM {{candle_indicators}}
