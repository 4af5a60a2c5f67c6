-- What must be read back from published prices; the spelling of the JSON itself is free.
SELECT pair || '-' || strftime(ts, '%Y-%m-%d %H:%M') AS msg_key, pair, strftime(ts, '%Y-%m-%d %H:%M:%S.%f') AS ts_text,
       price, if(isfinite(volume), volume, NULL) AS volume
FROM {{finite_prices}}
