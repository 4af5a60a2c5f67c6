SELECT owners.*, street_address, city, state, postal_code, country
FROM {{number_owners}} owners LEFT JOIN crm_addresses USING (account_id)
