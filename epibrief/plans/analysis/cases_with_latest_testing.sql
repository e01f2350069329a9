WITH testing AS (
    SELECT DISTINCT entity, report_date AS lab_date, (sum(greatest(tests, 0)) OVER so_far)::BIGINT AS cum_tests,
        (sum(greatest(positives, 0)) OVER so_far)::BIGINT AS cum_positives
    FROM dated_submissions
    WINDOW so_far AS (PARTITION BY entity ORDER BY report_date)
)
SELECT c.entity, report_date, total_cases, lab_date, cum_tests, cum_positives,
    cum_positives / nullif(cum_tests, 0) AS positivity
FROM case_days c
ASOF LEFT JOIN testing t ON t.entity = c.entity AND c.report_date > t.lab_date
WHERE c.entity <> 'Nationwide'
