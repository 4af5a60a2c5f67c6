SELECT * EXCLUDE (mid) FROM {{valid_ticks}}
