SELECT pair_name AS pair, tick_ts AS ts, mid AS price, 1::DOUBLE AS volume FROM {{valid_ticks}}
