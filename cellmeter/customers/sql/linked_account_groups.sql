WITH RECURSIVE contacts AS (
    SELECT account_id, 'number' AS kind, regexp_replace(phone_number, '[^0-9]', '', 'g') AS contact FROM crm_accounts
    UNION ALL
    SELECT account_id, 'mailbox', lower(trim(email, ' ')) FROM crm_accounts
), links AS (
    SELECT a.account_id AS src, b.account_id AS dst FROM contacts a JOIN contacts b USING (kind, contact) WHERE contact <> ''
), reachable(account_id, other) AS (
    SELECT account_id, account_id FROM crm_accounts
    UNION
    SELECT account_id, dst FROM reachable JOIN links ON src = other
)
SELECT account_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
