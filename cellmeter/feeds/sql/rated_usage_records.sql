SELECT topic, partition_no, msg_offset, feed, msisdn, event_ts::DATE AS usage_date, usage_type,
       up_bytes, down_bytes, call_seconds,
       (up_bytes + down_bytes) / pow(1024, 3) * 49 AS data_cost,
       call_seconds / 60 AS voice_cost
FROM {{valid_records}}
