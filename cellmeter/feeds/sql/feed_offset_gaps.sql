WITH offsets AS (
    SELECT 'cdr_messages' AS source_table, topic, partition_no, msg_offset FROM cdr_messages
    UNION SELECT 'tick_messages', topic, partition_no, msg_offset FROM tick_messages
    UNION SELECT 'crm_messages', topic, partition_no, msg_offset FROM crm_messages
)
SELECT source_table, topic, partition_no,
       msg_offset + 1 AS first_missing,
       lead(msg_offset) OVER (PARTITION BY source_table, topic, partition_no ORDER BY msg_offset) - 1 AS last_missing,
       last_missing - msg_offset AS missing_messages
FROM offsets
QUALIFY missing_messages > 0
