WITH candles AS {{ohlc}}
SELECT * FROM {{candle_indicators}}
