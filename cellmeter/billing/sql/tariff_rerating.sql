WITH months AS (
    SELECT msisdn, date_trunc('month', usage_date)::DATE AS month_start,
           (coalesce(sum(total_up_bytes), 0) + coalesce(sum(total_down_bytes), 0))::BIGINT AS data_bytes,
           coalesce(sum(data_cost), 0) AS stored_zar
    FROM daily_usage_store
    GROUP BY ALL
)
SELECT *, data_bytes / pow(1024, 3) * 49 AS binary_zar, data_bytes / 1e9 * 49 AS decimal_zar,
       decimal_zar - binary_zar AS difference_zar
FROM months
WHERE data_bytes <> 0
