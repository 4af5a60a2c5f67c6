SELECT phone_number AS msisdn, account_id, owner_name, email
FROM crm_accounts
WHERE phone_number <> ''
QUALIFY row_number() OVER (PARTITION BY phone_number ORDER BY modified_ts DESC NULLS LAST, account_id DESC) = 1
