WITH billable_records AS {{valid_records}}
SELECT * FROM {{priced_daily_totals}}
