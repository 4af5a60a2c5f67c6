WITH ticks AS (
    SELECT *, tick_ts::DATE AS tick_date, (ask_price - bid_price)::DECIMAL(11, 6) AS width,
           epoch_us(tick_ts) - epoch_us(lag(tick_ts) OVER (PARTITION BY pair_name, tick_date ORDER BY tick_ts)) AS silence
    FROM {{valid_ticks}}
)
SELECT pair_name, tick_date, count(*) AS ticks, avg(width)::DOUBLE AS mean_width,
       list_sort(list(width))[(count(*) + 1) // 2] AS median_width, max(width) AS max_width,
       count(*) FILTER (width < 0) AS crossed, count(*) FILTER (spread <> width) AS inconsistent,
       max(silence) AS longest_silence_us
FROM ticks
GROUP BY ALL
