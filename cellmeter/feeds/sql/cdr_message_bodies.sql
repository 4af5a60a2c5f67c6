-- Each call record message once, with its feed and, if it is a JSON object, its body.
SELECT *,
       CASE replace(topic, '-', '_') WHEN 'cdr_data' THEN 'data' WHEN 'cdr_voice' THEN 'voice' END AS feed,
       CASE WHEN json_type(TRY_CAST(msg_value AS JSON)) = 'OBJECT' THEN msg_value::JSON END AS body
FROM cdr_messages
QUALIFY row_number() OVER (PARTITION BY topic, partition_no, msg_offset ORDER BY arrival_seq) = 1
