WITH sightings AS (
    SELECT msisdn, event_ts, tower_id, 1800 AS max_gap
    FROM cdr_events
    WHERE msisdn IS NOT NULL AND event_ts IS NOT NULL AND tower_id IS NOT NULL
)
SELECT msisdn, tower_id, session_start, session_end, interactions FROM {{tower_runs}}
