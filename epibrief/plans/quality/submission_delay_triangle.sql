WITH delays AS (
    SELECT report_date, greatest(update_date - report_date, 0)::INTEGER AS delay_days, count(*) AS submissions,
        sum(greatest(tests, 0))::BIGINT AS tests
    FROM dated_submissions
    WHERE update_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(tests) OVER (PARTITION BY report_date ORDER BY delay_days))::BIGINT AS cum_tests,
    cum_tests / nullif(sum(tests) OVER (PARTITION BY report_date), 0) AS share_arrived
FROM delays
