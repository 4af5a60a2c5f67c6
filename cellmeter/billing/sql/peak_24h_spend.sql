WITH hourly AS (
    SELECT msisdn, hour_start, sum(units) AS units, count(*) AS records
    FROM {{costed_usage}}
    WHERE msisdn <> '' AND event_ts IS NOT NULL
    GROUP BY ALL
), stretches AS (
    SELECT msisdn, hour_start, sum(units) OVER last_day AS spent, sum(records) OVER last_day AS records,
           sum(units) OVER (PARTITION BY msisdn) AS total
    FROM hourly
    WINDOW last_day AS (PARTITION BY msisdn ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
)
SELECT msisdn, hour_start AS peak_hour, spent / 3e9 AS peak_spend_zar, records::BIGINT AS peak_records,
       total / 3e9 AS total_spend_zar
FROM stretches
QUALIFY row_number() OVER (PARTITION BY msisdn ORDER BY spent DESC, hour_start) = 1
