WITH changes AS (
    SELECT *, max(change_no) OVER (PARTITION BY row_key) AS last_no
    FROM {{valid_changes}}
    WHERE source_table = 'addresses'
)
SELECT row_key AS account_id, image->>'street_address' AS street_address, image->>'city' AS city,
       image->>'state' AS state, image->>'postal_code' AS postal_code, image->>'country' AS country,
       modified_us AS modified_ts, op AS cdc_operation, change_no < last_no AS is_deleted
FROM changes
WHERE op <> 'd'
QUALIFY change_no = max(change_no) OVER (PARTITION BY row_key)
