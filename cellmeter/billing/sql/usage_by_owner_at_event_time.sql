WITH states AS (
    SELECT row_key AS account_id, broker_ts::TIMESTAMP AS since, msg_offset, partition_no, topic,
           if(op = 'd', NULL, image->>'phone_number') AS phone_number, modified_us
    FROM {{valid_changes}}
    WHERE source_table = 'accounts'
    UNION ALL BY NAME
    SELECT account_id, TIMESTAMP '-infinity' AS since, phone_number, epoch_us(modified_ts) AS modified_us FROM crm_accounts
), holdings AS (
    SELECT *, lead(since, 1, TIMESTAMP 'infinity')
                  OVER (PARTITION BY account_id ORDER BY since, msg_offset, partition_no, topic) AS ended
    FROM states
), usage AS (
    SELECT msisdn, event_ts, count(*) AS records, sum(units) AS units
    FROM {{costed_usage}}
    WHERE msisdn <> '' AND event_ts IS NOT NULL
    GROUP BY ALL
), owned AS (
    SELECT usage.*, account_id
    FROM usage LEFT JOIN holdings ON phone_number = msisdn AND event_ts >= since AND event_ts < ended
    QUALIFY row_number() OVER (PARTITION BY msisdn, event_ts ORDER BY modified_us DESC NULLS LAST, account_id DESC) = 1
)
SELECT msisdn, account_id, sum(records)::BIGINT AS records, sum(units) / 3e9 AS cost_zar FROM owned GROUP BY ALL
