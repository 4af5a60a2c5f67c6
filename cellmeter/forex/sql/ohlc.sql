SELECT * EXCLUDE (seconds, ticks) FROM {{price_candles}} WHERE seconds = 60
