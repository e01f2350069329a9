WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY report_date, submission_id) AS seq_no
    FROM dated_submissions
)
SELECT entity, seq_no, submission_id, report_date,
    CASE WHEN count(tests) OVER so_far = seq_no THEN sum(tests) OVER so_far END::BIGINT AS running_tests,
    CASE WHEN count(positives) OVER so_far = seq_no THEN sum(positives) OVER so_far END::BIGINT AS running_positives
FROM numbered
WINDOW so_far AS (PARTITION BY entity ORDER BY seq_no)
