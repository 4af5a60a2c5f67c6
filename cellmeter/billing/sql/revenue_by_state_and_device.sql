SELECT ['state_device', 'state', 'device', 'total'][grouping(state, device_type) + 1] AS level,
       state, device_type, count(DISTINCT msisdn) AS subscribers, count(*) AS records, sum(units) / 3e9 AS revenue_zar
FROM {{costed_usage}} usage
LEFT JOIN {{user_dimension}} users USING (msisdn)
LEFT JOIN (FROM {{device_dimension}} WHERE is_latest) devices USING (msisdn)
GROUP BY CUBE (state, device_type)
HAVING count(*) > 0
