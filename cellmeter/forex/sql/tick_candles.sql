SELECT unit, pair_name AS pair, date_trunc(unit, tick_ts) AS window_start,
       first(mid ORDER BY tick_ts, partition_no, msg_offset) AS open, max(mid) AS high, min(mid) AS low,
       last(mid ORDER BY tick_ts, partition_no, msg_offset) AS close, count(*)::DOUBLE AS volume
FROM (SELECT *, unnest(['minute', 'hour']) AS unit FROM {{valid_ticks}})
GROUP BY ALL
