SELECT seconds, pair, time_bucket(to_seconds(seconds), ts::TIMESTAMP, TIMESTAMP '1970-01-01') AS window_start,
       first(price ORDER BY ts, price) FILTER (isfinite(price)) AS open,
       max(price) FILTER (isfinite(price)) AS high,
       min(price) FILTER (isfinite(price)) AS low,
       last(price ORDER BY ts, price) FILTER (isfinite(price)) AS close,
       sum(volume) AS volume,
       count(*) FILTER (isfinite(price)) AS ticks
FROM (SELECT *, unnest([60, 1800, 3600]) AS seconds FROM fx_prices WHERE pair IS NOT NULL AND ts IS NOT NULL)
GROUP BY ALL
HAVING ticks > 0
