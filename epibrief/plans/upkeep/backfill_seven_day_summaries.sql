SELECT *
FROM seven_day_summaries
WHERE run_date <= DATE '2021-05-20' AND days_reported > 0
