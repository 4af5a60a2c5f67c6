WITH records AS {{valid_records}}
SELECT event_ts, msisdn, feed AS cdr_type, NULL::VARCHAR AS call_type, NULL::BIGINT AS duration_sec,
       up_bytes + down_bytes AS bytes, body->>'tower_id' AS tower_id, usage_type AS data_type,
       body->>'ip_address' AS ip_address, body->>'website_url' AS website_url
FROM records WHERE feed = 'data'
UNION ALL BY NAME
SELECT event_ts, msisdn, feed AS cdr_type, usage_type AS call_type, call_seconds AS duration_sec,
       body->>'tower_id' AS tower_id, body->>'dest_nr' AS dest_nr
FROM records WHERE feed = 'voice'
