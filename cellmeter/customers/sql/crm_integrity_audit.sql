SELECT 'account_without_address' AS finding, account_id AS entity_id FROM crm_accounts ANTI JOIN crm_addresses USING (account_id)
UNION ALL SELECT 'account_without_device', account_id FROM crm_accounts ANTI JOIN crm_devices USING (account_id)
UNION ALL SELECT 'missing_number', account_id FROM crm_accounts WHERE phone_number IS NULL OR phone_number = ''
UNION ALL SELECT 'address_without_account', account_id FROM crm_addresses ANTI JOIN crm_accounts USING (account_id)
UNION ALL SELECT 'device_without_account', device_id FROM crm_devices ANTI JOIN crm_accounts USING (account_id)
UNION ALL SELECT 'shared_number', account_id FROM crm_accounts WHERE phone_number <> ''
          QUALIFY count(*) OVER (PARTITION BY phone_number) > 1
