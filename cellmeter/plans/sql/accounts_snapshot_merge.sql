WITH changes AS (SELECT * FROM {{last_changes}} WHERE source_table = 'accounts')
SELECT row_key AS account_id, image->>'owner_name' AS owner_name, image->>'email' AS email,
       image->>'phone_number' AS phone_number, make_timestamp(modified_us) AS modified_ts, op AS cdc_operation
FROM changes WHERE op <> 'd'
UNION ALL BY NAME
SELECT * REPLACE (modified_ts::TIMESTAMP AS modified_ts) FROM crm_accounts ANTI JOIN changes ON row_key = account_id
