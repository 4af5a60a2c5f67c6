WITH network AS (
    SELECT msisdn, event_ts::DATE AS usage_date, cdr_type, count(*) AS records,
           sum(if(cdr_type = 'voice', duration_sec, bytes))::BIGINT AS quantity
    FROM cdr_events WHERE cdr_type IN ('voice', 'data') GROUP BY ALL
), billed AS (
    SELECT msisdn, event_ts::DATE AS usage_date, cdr_type, count(*) AS records,
           sum(if(cdr_type = 'voice', duration_sec, bytes))::BIGINT AS quantity
    FROM billable_usage WHERE cdr_type IN ('voice', 'data') GROUP BY ALL
), sides AS (
    SELECT coalesce(n.msisdn, b.msisdn) AS msisdn, coalesce(n.usage_date, b.usage_date) AS usage_date,
           coalesce(n.cdr_type, b.cdr_type) AS cdr_type,
           coalesce(n.records, 0) AS network_records, coalesce(b.records, 0) AS billed_records,
           coalesce(n.quantity, 0) AS network_quantity, coalesce(b.quantity, 0) AS billed_quantity
    FROM network n FULL JOIN billed b
      ON n.msisdn IS NOT DISTINCT FROM b.msisdn AND n.usage_date IS NOT DISTINCT FROM b.usage_date AND n.cdr_type = b.cdr_type
)
SELECT *, (network_quantity - billed_quantity) * if(cdr_type = 'voice', 1 / 60, 49 / 1e9) AS unbilled_zar
FROM sides
WHERE network_records <> billed_records OR network_quantity <> billed_quantity
