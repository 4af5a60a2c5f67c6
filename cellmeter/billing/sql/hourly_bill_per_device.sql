SELECT msisdn, hour_start, device_id, account_id, device_name, device_type, device_os, hour_cost_zar, running_balance_zar
FROM {{running_balance}} bill
LEFT JOIN {{number_owners}} owners USING (msisdn)
LEFT JOIN crm_devices USING (account_id)
