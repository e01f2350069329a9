SELECT entity, tests, positives, percent_positive, report_date
FROM daily_testing_with_total
QUALIFY report_date >= max(report_date) OVER () - 30
