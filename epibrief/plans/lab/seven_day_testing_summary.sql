SELECT * EXCLUDE (run_date)
FROM seven_day_summaries
WHERE run_date = DATE '2021-05-20'
