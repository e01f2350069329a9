WITH days AS (
    SELECT entity, report_date, sum(greatest(tests, 0))::BIGINT AS tests,
        sum(greatest(positives, 0))::BIGINT AS positives, max(greatest(update_date, DATE '2021-05-17')) AS loaded
    FROM dated_submissions
    GROUP BY ALL
)
SELECT entity, report_date, tests, positives, (sum(tests) OVER so_far)::BIGINT AS cum_tests,
    (sum(positives) OVER so_far)::BIGINT AS cum_positives, max(loaded) OVER so_far AS last_load
FROM days
WINDOW so_far AS (PARTITION BY entity ORDER BY report_date)
