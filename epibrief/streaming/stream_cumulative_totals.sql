WITH days AS (
    SELECT entity, report_date, sum(greatest(tests, 0)) AS tests, sum(greatest(positives, 0)) AS positives
    FROM dated_submissions
    GROUP BY ALL
)
SELECT entity, sum(tests)::BIGINT AS cum_tests, sum(positives)::BIGINT AS cum_positives, count(*) AS distinct_days,
    max(report_date) AS last_date, arg_max(tests, report_date)::BIGINT AS last_day_tests
FROM days
GROUP BY entity
