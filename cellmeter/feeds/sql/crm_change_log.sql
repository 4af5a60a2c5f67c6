WITH judged AS {{judged_changes}}
SELECT topic, partition_no, msg_offset, status, source_table, op, row_key,
       epoch_ms(TRY_CAST(envelope->>'ts_ms' AS BIGINT)) AS changed_at,
       CASE WHEN op = 'u' AND json_type(envelope, 'before') = 'OBJECT' THEN coalesce(array_to_string(list_filter(
           list_sort(['account_id', 'modified_ts'] || CASE source_table
               WHEN 'accounts' THEN ['owner_name', 'email', 'phone_number']
               WHEN 'addresses' THEN ['street_address', 'city', 'state', 'postal_code', 'country']
               ELSE ['device_id', 'device_name', 'device_type', 'device_os'] END),
           lambda name: json_extract_string(envelope, '$.before.' || name)
               IS DISTINCT FROM json_extract_string(envelope, '$.after.' || name)), ','), '') END AS changed_fields
FROM judged WHERE status = 'valid'
UNION ALL BY NAME
SELECT topic, partition_no, msg_offset, status FROM judged WHERE status <> 'valid'
