WITH sightings AS (SELECT msisdn, event_ts, tower_id, NULL::INT AS max_gap FROM cdr_events)
SELECT * FROM {{tower_runs}}
