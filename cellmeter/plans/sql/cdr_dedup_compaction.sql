SELECT event_ts::TIMESTAMP AS event_ts, msisdn, cdr_type, call_type, duration_sec, bytes, tower_id,
       list_sort(map_entries(other_meta)) AS meta_entries, count(*) AS copies
FROM cdr_events
GROUP BY ALL
