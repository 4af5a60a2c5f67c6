SELECT (SELECT count(*) FROM cdr_messages) AS deliveries,
       (SELECT count(*) FROM cdr_messages) - count(*) AS duplicates,
       count(*) AS messages,
       count(*) FILTER (reject_reason IS NULL AND feed = 'data') AS data_records,
       count(*) FILTER (reject_reason IS NULL AND feed = 'voice') AS voice_records,
       count(reject_reason) AS rejected
FROM {{judged_messages}}
