WITH exported AS (
    SELECT 'accounts' AS source_table, account_id AS row_key, to_json(a) AS original
    FROM (SELECT * REPLACE (epoch_us(modified_ts) AS modified_ts) FROM crm_accounts) a
    UNION ALL SELECT 'addresses', account_id, to_json(a)
    FROM (SELECT * REPLACE (epoch_us(modified_ts) AS modified_ts) FROM crm_addresses) a
    UNION ALL SELECT 'devices', device_id, to_json(a)
    FROM (SELECT * REPLACE (epoch_us(modified_ts) AS modified_ts) FROM crm_devices) a
), paired AS (
    SELECT *,
           if(change_no = 1, original,
              lag(if(op = 'd', NULL, image)) OVER (PARTITION BY source_table, row_key ORDER BY change_no)) AS prior_row,
           CASE WHEN op = 'r' THEN image
                WHEN op = 'u' AND json_type(envelope, 'before') = 'OBJECT' THEN json_extract(envelope, 'before') END AS shown
    FROM {{valid_changes}} LEFT JOIN exported USING (source_table, row_key)
), compared AS (
    SELECT *,
           CASE WHEN prior_row IS NOT NULL AND shown IS NOT NULL THEN nullif(array_to_string(list_filter(
               list_sort(['account_id', 'modified_ts'] || CASE source_table
                   WHEN 'accounts' THEN ['owner_name', 'email', 'phone_number']
                   WHEN 'addresses' THEN ['street_address', 'city', 'state', 'postal_code', 'country']
                   ELSE ['device_id', 'device_name', 'device_type', 'device_os'] END),
               lambda name: json_extract_string(prior_row, '$.' || name)
                   IS DISTINCT FROM json_extract_string(shown, '$.' || name)), ','), '') END AS differing_fields
    FROM paired
)
SELECT topic, partition_no, msg_offset, source_table, row_key, op,
       CASE WHEN op = 'c' AND prior_row IS NOT NULL THEN 'created_twice'
            WHEN op <> 'c' AND prior_row IS NULL THEN 'missing_row'
            WHEN differing_fields IS NOT NULL THEN 'stale_row' END AS problem,
       differing_fields
FROM compared WHERE problem IS NOT NULL
