SELECT entity, (row_number() OVER (PARTITION BY entity ORDER BY week_start))::INTEGER AS week_no,
    week_start, week_label, tests, positives, negatives, positivity, tests_per_day, days_reported
FROM weekly_testing_summary
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity ORDER BY week_start DESC) <= 12
