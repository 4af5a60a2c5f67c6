WITH active AS (
    SELECT DISTINCT msisdn, event_ts::DATE AS active_date, (min(event_ts) OVER (PARTITION BY msisdn))::DATE AS cohort_date
    FROM cdr_events
    WHERE msisdn <> '' AND year(event_ts) >= 2000
), sizes AS (
    SELECT cohort_date, count(DISTINCT msisdn) AS cohort_size FROM active GROUP BY ALL
)
SELECT cohort_date, (active_date - cohort_date)::INT AS day_no, count(*) AS active_subscribers, cohort_size,
       count(*) / cohort_size AS retention
FROM active JOIN sizes USING (cohort_date)
GROUP BY cohort_date, day_no, cohort_size
