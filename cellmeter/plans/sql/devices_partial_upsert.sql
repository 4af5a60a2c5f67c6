WITH versions AS (
    SELECT row_key AS device_id, TRY_CAST(image->>'account_id' AS BIGINT) AS account_id,
           image->>'device_name' AS device_name, image->>'device_type' AS device_type, image->>'device_os' AS device_os,
           make_timestamp(modified_us) AS modified_ts, change_no
    FROM {{valid_changes}}
    WHERE source_table = 'devices' AND op <> 'd'
    UNION ALL BY NAME
    SELECT * REPLACE (modified_ts::TIMESTAMP AS modified_ts), 0 AS change_no FROM crm_devices
)
SELECT device_id, first_value(account_id) OVER (PARTITION BY device_id ORDER BY change_no) AS account_id,
       device_name, device_type, device_os, modified_ts
FROM versions
QUALIFY change_no = max(change_no) OVER (PARTITION BY device_id)
