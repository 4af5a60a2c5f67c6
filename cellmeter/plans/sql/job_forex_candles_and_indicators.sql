SELECT 'm1' AS resolution, * FROM {{indicators}}
UNION ALL BY NAME
SELECT if(seconds = 1800, 'm30', 'h1') AS resolution, * EXCLUDE (seconds, ticks) FROM {{price_candles}} WHERE seconds > 60
