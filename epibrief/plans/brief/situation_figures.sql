WITH latest AS (
    SELECT * FROM weekly_testing_history QUALIFY week_no = max(week_no) OVER (PARTITION BY entity)
)
SELECT row_id, entity, total_cases, new_cases, new_cases_per_100k, active_cases, total_deaths,
    c.cum_tests, c.positivity AS cum_positivity, c.tests_per_1000 AS cum_tests_per_1000,
    s.negatives_per_positive, s.tests_per_day, s.tests_per_1000, w.week_start, w.positivity AS week_positivity
FROM case_snapshot_rates
LEFT JOIN cumulative_testing_indicators c USING (entity)
LEFT JOIN seven_day_testing_summary s USING (entity)
LEFT JOIN latest w USING (entity)
