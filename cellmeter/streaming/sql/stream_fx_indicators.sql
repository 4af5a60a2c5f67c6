SELECT * EXCLUDE (high, low, volume) FROM {{indicators}}
WHERE window_start + INTERVAL 31 MINUTE <= (SELECT max(ts) FROM {{finite_prices}})
