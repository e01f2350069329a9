WITH grid AS (
    SELECT entity, unnest((SELECT list(DISTINCT report_date) FROM parsed_lab_reports)) AS report_date
    FROM (SELECT DISTINCT entity FROM parsed_lab_reports)
)
SELECT g.entity, g.report_date, submission_id, tests, positives, percent_positive
FROM grid g
LEFT JOIN parsed_lab_reports r
    ON r.entity IS NOT DISTINCT FROM g.entity AND r.report_date IS NOT DISTINCT FROM g.report_date
