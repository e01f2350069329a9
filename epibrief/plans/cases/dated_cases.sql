-- The case rows with an entity and a day.
SELECT *, dated_at::DATE AS report_date, report_date - dayofweek(report_date)::INTEGER AS week_start
FROM daily_cases
WHERE entity IS NOT NULL AND dated_at IS NOT NULL
