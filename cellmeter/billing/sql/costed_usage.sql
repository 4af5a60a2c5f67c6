-- units is the exact cost in three-billionths of a ZAR.
SELECT msisdn, event_ts::TIMESTAMP AS event_ts, date_trunc('hour', event_ts::TIMESTAMP) AS hour_start,
       if(cdr_type = 'voice', duration_sec, 0) AS seconds,
       if(cdr_type = 'data', bytes, 0) AS volume,
       coalesce(seconds, 0)::HUGEINT * 50000000 + coalesce(volume, 0)::HUGEINT * 147 AS units
FROM billable_usage
