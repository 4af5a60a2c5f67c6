SELECT arrival_seq, topic, partition_no, msg_offset,
       greatest(-1, max(msg_offset) OVER earlier) AS high_water,
       CASE WHEN msg_offset > high_water THEN 'kept'
            WHEN row_number() OVER same_message > 1 THEN 'redelivered'
            ELSE 'overtaken' END AS verdict
FROM cdr_messages
WINDOW earlier AS (PARTITION BY topic, partition_no ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       same_message AS (PARTITION BY topic, partition_no, msg_offset ORDER BY arrival_seq)
