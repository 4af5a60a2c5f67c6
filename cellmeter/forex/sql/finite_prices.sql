SELECT pair, ts::TIMESTAMP AS ts, price, volume
FROM fx_prices
WHERE pair IS NOT NULL AND ts IS NOT NULL AND isfinite(price)
