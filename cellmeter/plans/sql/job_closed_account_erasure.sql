WITH held AS (
    SELECT account_id, phone_number FROM crm_accounts
    UNION SELECT row_key, image->>'phone_number' FROM {{valid_changes}} WHERE source_table = 'accounts'
), erased AS (
    SELECT phone_number FROM held
    WHERE phone_number <> '' AND account_id IN (SELECT row_key FROM {{last_changes}} WHERE source_table = 'accounts' AND op = 'd')
    EXCEPT SELECT phone_number FROM {{accounts_snapshot_merge}}
), judged AS (
    SELECT *, CASE WHEN msisdn IN (FROM erased) THEN 'subscriber'
                   WHEN other_meta['dest_nr'] IN (FROM erased) THEN 'destination' ELSE 'none' END AS erasure
    FROM cdr_events
)
SELECT event_ts, if(erasure = 'subscriber', NULL, msisdn) AS msisdn, cdr_type, call_type, duration_sec, bytes, tower_id,
       CASE WHEN erasure <> 'subscriber' THEN list_sort(list_filter(
           map_entries(other_meta), lambda entry: erasure = 'none' OR entry.key <> 'dest_nr')) END AS meta_entries,
       erasure
FROM judged
