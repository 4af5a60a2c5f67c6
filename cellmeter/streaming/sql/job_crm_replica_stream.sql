WITH live AS (SELECT * FROM {{last_changes}} WHERE op <> 'd'), details AS (
    SELECT source_table, row_key, image->>'owner_name' AS owner_name, image->>'email' AS email,
           image->>'phone_number' AS phone_number
    FROM live WHERE source_table = 'accounts'
    UNION ALL BY NAME
    SELECT source_table, row_key, image->>'street_address' AS street_address, image->>'city' AS city,
           image->>'state' AS state, image->>'postal_code' AS postal_code, image->>'country' AS country
    FROM live WHERE source_table = 'addresses'
    UNION ALL BY NAME
    SELECT source_table, row_key, image->>'device_name' AS device_name, image->>'device_type' AS device_type,
           image->>'device_os' AS device_os
    FROM live WHERE source_table = 'devices'
)
SELECT source_table, row_key, TRY_CAST(image->>'account_id' AS BIGINT) AS account_id,
       details.* EXCLUDE (source_table, row_key), modified_us AS modified_ts, op AS cdc_operation
FROM live JOIN details USING (source_table, row_key)
