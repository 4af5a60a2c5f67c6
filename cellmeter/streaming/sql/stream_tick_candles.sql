SELECT * EXCLUDE (unit) FROM {{tick_candles}} WHERE unit = 'minute'
