SELECT 'billable_usage' AS source_table, event_ts::TIMESTAMP AS event_ts, msisdn, cdr_type, duration_sec, bytes, unit_price_zar
FROM billable_usage
UNION ALL
SELECT 'cdr_events', event_ts::TIMESTAMP, msisdn, cdr_type, duration_sec, bytes, NULL FROM cdr_events
