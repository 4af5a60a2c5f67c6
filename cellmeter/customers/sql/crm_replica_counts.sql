WITH exported AS (
    SELECT 'accounts' AS source_table, account_id AS row_key, true AS is_exported FROM crm_accounts
    UNION ALL SELECT 'addresses', account_id, true FROM crm_addresses
    UNION ALL SELECT 'devices', device_id, true FROM crm_devices
), keyed AS (
    SELECT source_table, is_exported, op FROM exported FULL JOIN {{last_changes}} changes USING (source_table, row_key)
)
SELECT source_table,
       count(is_exported) AS exported_rows,
       count(*) FILTER (is_exported IS NULL AND op <> 'd') AS inserted_rows,
       count(*) FILTER (is_exported AND op <> 'd') AS replaced_rows,
       count(*) FILTER (is_exported AND op = 'd') AS deleted_rows,
       exported_rows + inserted_rows - deleted_rows AS current_rows
FROM (VALUES ('accounts'), ('addresses'), ('devices')) names(source_table) LEFT JOIN keyed USING (source_table)
GROUP BY source_table
