SELECT * FROM {{windowed_summaries}}
WHERE window_start + to_seconds(window_seconds + 1800) <= (SELECT max(event_ts)::TIMESTAMP FROM cdr_events)
