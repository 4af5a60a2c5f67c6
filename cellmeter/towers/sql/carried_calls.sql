SELECT tower_id, event_ts::TIMESTAMP AS began, began + to_seconds(duration_sec) AS ended
FROM cdr_events
WHERE cdr_type = 'voice' AND tower_id IS NOT NULL AND event_ts IS NOT NULL AND duration_sec > 0
