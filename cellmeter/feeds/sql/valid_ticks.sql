WITH bodies AS (
    SELECT DISTINCT partition_no, msg_offset, TRY_CAST(msg_value AS JSON) AS body
    FROM tick_messages
    WHERE topic = 'tick-data'
), typed AS (
    SELECT partition_no, msg_offset,
           CASE WHEN regexp_full_match(body->>'timestamp', '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z?)?')
                THEN TRY_CAST(body->>'timestamp' AS TIMESTAMP) END AS tick_ts,
           body->>'pair_name' AS pair_name,
           TRY_CAST(body->>'bid_price' AS DECIMAL(10, 6)) AS bid_price,
           TRY_CAST(body->>'ask_price' AS DECIMAL(10, 6)) AS ask_price,
           TRY_CAST(body->>'spread' AS DECIMAL(10, 6)) AS spread
    FROM bodies
)
SELECT *, (bid_price + ask_price)::DOUBLE / 2 AS mid
FROM typed
WHERE COLUMNS(*) IS NOT NULL AND length(pair_name) <= 10
