SELECT device_id, msisdn, account_id, device_name, device_type, device_os,
       row_number() OVER (PARTITION BY msisdn ORDER BY modified_ts DESC NULLS LAST, device_id DESC) = 1 AS is_latest
FROM crm_devices JOIN {{number_owners}} owners USING (account_id)
