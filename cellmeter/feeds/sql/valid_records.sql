SELECT * FROM {{judged_messages}} WHERE reject_reason IS NULL
