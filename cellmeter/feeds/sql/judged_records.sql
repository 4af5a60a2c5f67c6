-- Types and validates the rows of raw_records, which have a feed and a JSON body.
WITH texts AS (
    SELECT *,
           body->>'msisdn' AS msisdn,
           CASE feed WHEN 'data' THEN body->>'event_datetime' ELSE body->>'start_time' END AS time_text,
           CASE WHEN feed = 'data' AND json_exists(body, 'data_type') THEN body->>'data_type'
                WHEN feed = 'data' THEN 'unknown'
                WHEN json_exists(body, 'call_type') THEN body->>'call_type'
                ELSE 'voice' END AS usage_type,
           list_transform(
               [if(feed = 'data' AND json_exists(body, 'up_bytes'), body->>'up_bytes', '0'),
                if(feed = 'data' AND json_exists(body, 'down_bytes'), body->>'down_bytes', '0'),
                if(feed = 'voice' AND json_exists(body, 'call_duration_sec'), body->>'call_duration_sec', '0')],
               lambda text: if(regexp_full_match(text, '[+-]?[0-9]+'), TRY_CAST(text AS BIGINT), NULL)) AS counts
    FROM raw_records
), typed AS (
    SELECT *, counts[1] AS up_bytes, counts[2] AS down_bytes, counts[3] AS call_seconds,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
                THEN TRY_CAST(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END AS event_ts
    FROM texts
)
SELECT *,
       CASE WHEN body IS NULL THEN 'bad_json'
            WHEN feed IS NULL THEN 'unknown_topic'
            WHEN list_count(counts) < 3 THEN 'bad_count'
            WHEN coalesce(msisdn, '') = '' OR coalesce(time_text, '') = '' OR usage_type IS NULL THEN 'missing_field'
            WHEN event_ts IS NULL THEN 'bad_time' END AS reject_reason
FROM typed
