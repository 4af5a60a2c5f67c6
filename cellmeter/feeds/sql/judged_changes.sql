WITH bodies AS (
    SELECT DISTINCT *, TRY_CAST(msg_value AS JSON) AS body FROM crm_messages
), envelopes AS (
    SELECT *, if(json_type(body, 'payload') = 'OBJECT', json_extract(body, 'payload'), body) AS envelope
    FROM bodies
), parts AS (
    SELECT *,
           envelope->>'$.source.table' AS source_table,
           envelope->>'op' AS op,
           json_extract(envelope, if(op = 'd', 'before', 'after')) AS image,
           json_extract_string(image, if(source_table = 'devices', 'device_id', 'account_id')) AS key_text,
           if(regexp_full_match(key_text, '[+-]?[0-9]+'), TRY_CAST(key_text AS BIGINT), NULL) AS row_key
    FROM envelopes
)
SELECT *,
       TRY_CAST(image->>'modified_ts' AS BIGINT) AS modified_us,
       CASE WHEN msg_value IS NULL THEN 'tombstone'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN coalesce(source_table, '') NOT IN ('accounts', 'addresses', 'devices') THEN 'other_table'
            WHEN op IN ('c', 'u', 'r', 'd') AND row_key IS NOT NULL THEN 'valid'
            ELSE 'bad_change' END AS status
FROM parts
