SELECT entity, cum_tests, cum_positives, report_date, carried_forward
FROM daily_testing_with_total
QUALIFY report_date >= max(report_date) OVER () - 30
