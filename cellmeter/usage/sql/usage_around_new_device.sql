WITH added AS (
    SELECT topic, partition_no, msg_offset, row_key AS device_id, image->>'device_type' AS device_type,
           broker_ts::TIMESTAMP AS added_at, nullif(phone_number, '') AS msisdn
    FROM {{valid_changes}}
    LEFT JOIN crm_accounts ON account_id = TRY_CAST(image->>'account_id' AS BIGINT)
    WHERE source_table = 'devices' AND op = 'c'
), data AS (
    SELECT msisdn, event_ts::TIMESTAMP AS ts, bytes FROM billable_usage WHERE cdr_type = 'data'
)
SELECT added.*,
       coalesce(sum(bytes) FILTER (ts >= added_at - INTERVAL 72 HOUR AND ts < added_at), 0)::BIGINT AS bytes_before,
       coalesce(sum(bytes) FILTER (ts >= added_at AND ts < added_at + INTERVAL 72 HOUR), 0)::BIGINT AS bytes_after
FROM added LEFT JOIN data USING (msisdn)
GROUP BY ALL
