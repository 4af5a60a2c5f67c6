WITH sightings AS (SELECT msisdn, event_ts, tower_id, 1800 AS max_gap FROM cdr_events)
SELECT * FROM {{tower_runs}}
