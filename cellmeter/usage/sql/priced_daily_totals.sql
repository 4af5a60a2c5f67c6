-- Daily totals of the rows of billable_records.
SELECT msisdn, event_ts::DATE AS usage_date,
       if(feed = 'voice' AND usage_type = 'video', 'video_call', usage_type) AS usage_type,
       sum(up_bytes)::BIGINT AS total_up_bytes,
       sum(down_bytes)::BIGINT AS total_down_bytes,
       sum(call_seconds)::BIGINT AS total_call_seconds,
       sum(up_bytes + down_bytes) / pow(1024, 3) * 49 AS data_cost,
       sum(call_seconds) / 60 AS voice_cost
FROM billable_records
GROUP BY 1, 2, 3
