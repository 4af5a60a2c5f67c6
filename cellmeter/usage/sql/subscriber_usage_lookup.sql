SELECT * REPLACE (last_updated::TIMESTAMP AS last_updated)
FROM daily_usage_store
WHERE msisdn = '9990000000001' AND usage_date BETWEEN DATE '2024-02-08' AND DATE '2024-02-15'
