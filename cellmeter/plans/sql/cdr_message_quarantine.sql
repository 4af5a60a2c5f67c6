SELECT topic, partition_no, msg_offset, reject_reason, msg_value FROM {{judged_messages}} WHERE reject_reason IS NOT NULL
