SELECT topic, partition_no, msg_offset, feed, broker_ts::DATE AS archive_date, broker_ts::TIMESTAMP AS broker_ts,
       msg_key, msg_value
FROM {{cdr_message_bodies}}
WHERE feed IS NOT NULL
