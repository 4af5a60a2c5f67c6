-- What must be read back from published call records; the spelling of the JSON itself is free.
SELECT 'cdr-' || cdr_type AS topic, msisdn AS msg_key, strftime(event_ts::TIMESTAMP, '%Y-%m-%d %H:%M:%S.%f') AS event_ts_text,
       call_type, duration_sec, bytes, tower_id, other_meta['website_url'] AS website_url
FROM cdr_events
WHERE cdr_type IN ('voice', 'data')
