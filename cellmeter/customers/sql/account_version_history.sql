WITH states AS (
    SELECT row_key AS account_id, change_no, broker_ts::TIMESTAMP AS since,
           CASE WHEN op <> 'd' THEN [image->>'owner_name', image->>'email', image->>'phone_number'] END AS details
    FROM {{valid_changes}}
    WHERE source_table = 'accounts'
    UNION ALL
    SELECT account_id, 0, NULL, [owner_name, email, phone_number] FROM crm_accounts
), turns AS (
    SELECT * FROM states
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY account_id ORDER BY change_no)
)
SELECT account_id, count(details) OVER in_order AS version_no,
       details[1] AS owner_name, details[2] AS email, details[3] AS phone_number,
       since AS valid_from, lead(since) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM turns
WINDOW in_order AS (PARTITION BY account_id ORDER BY change_no)
QUALIFY details IS NOT NULL
