WITH records AS (
    SELECT feed, body, 'file' AS route FROM {{file_record_bodies}}
    UNION ALL
    SELECT feed, body, 'message' FROM {{cdr_message_bodies}} WHERE feed IS NOT NULL
)
SELECT feed,
       body->>'msisdn' AS msisdn,
       json_extract_string(body, if(feed = 'voice', 'start_time', 'event_datetime')) AS time_text,
       count(*) FILTER (route = 'file') AS file_records,
       count(*) FILTER (route = 'message') AS message_records
FROM records
WHERE msisdn <> '' AND time_text <> ''
GROUP BY ALL
HAVING file_records <> message_records
