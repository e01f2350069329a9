WITH days AS (
    SELECT entity, report_date, sum(tests)::BIGINT AS tests FROM dated_submissions WHERE tests IS NOT NULL GROUP BY ALL
),
baselines AS (
    SELECT d.entity, d.report_date, d.tests, count(*)::INTEGER AS baseline_days, median(b.tests::DOUBLE) AS median_tests
    FROM days d
    JOIN days b ON b.entity = d.entity AND d.report_date - b.report_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, tests / median_tests AS ratio
FROM baselines
WHERE baseline_days >= 7 AND median_tests > 0 AND tests > 5 * median_tests
