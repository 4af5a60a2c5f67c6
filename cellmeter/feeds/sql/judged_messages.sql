WITH raw_records AS {{cdr_message_bodies}}
SELECT * FROM {{judged_records}}
