WITH messages AS (
    SELECT 'cdr_messages' AS source_table, topic, broker_ts, body FROM {{cdr_message_bodies}}
    UNION ALL
    SELECT 'tick_messages', topic, broker_ts, TRY_CAST(msg_value AS JSON) FROM (SELECT DISTINCT * FROM tick_messages)
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(body))) AS field_name FROM messages
)
SELECT source_table, topic, field_name,
       CASE json_type(body, '/' || field_name)
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_kind,
       count(*) AS messages, min(broker_ts)::TIMESTAMP AS first_seen, max(broker_ts)::TIMESTAMP AS last_seen
FROM fields
GROUP BY ALL
