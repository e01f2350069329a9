WITH kept AS (
    SELECT report_date, greatest(tests, 0) AS tests, update_date - report_date AS delay,
        (DATE '2021-05-19' - report_date)::INTEGER AS age_days
    FROM dated_submissions
    WHERE update_date <= DATE '2021-05-19'
),
recent AS (
    SELECT report_date, age_days, sum(tests)::BIGINT AS tests_so_far
    FROM kept
    WHERE age_days BETWEEN 0 AND 27
    GROUP BY ALL
),
shares AS (
    SELECT *, (
        SELECT sum(if(t.delay <= recent.age_days, t.tests, 0)) / nullif(sum(t.tests), 0)
        FROM kept t
        WHERE t.age_days >= 28
    ) AS expected_share
    FROM recent
)
SELECT *, tests_so_far / nullif(expected_share, 0) AS nowcast_tests FROM shares
