SELECT bill.*, users.account_id, owner_name, email, city, state, device_id, device_name, device_type, device_os,
       qorzar_rate, velqor_rate
FROM {{running_balance}} bill
LEFT JOIN {{user_dimension}} users USING (msisdn)
LEFT JOIN (FROM {{device_dimension}} WHERE is_latest) devices USING (msisdn)
LEFT JOIN {{hourly_fx_rates}} rates USING (hour_start)
