WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY submission_id) AS copy_no FROM dated_submissions
)
SELECT entity, report_date, count(*) AS row_count, count(DISTINCT submission_id) AS submissions,
    coalesce(sum(tests), 0)::BIGINT AS tests_all, coalesce(sum(tests) FILTER (copy_no = 1), 0)::BIGINT AS tests_once,
    max(submission_id) AS latest_submission_id
FROM copies
GROUP BY entity, report_date
HAVING count(*) >= 2
