SELECT report_date, count(*) AS submissions, count(revision_id) AS revised,
    sum(greatest(tests, 0))::BIGINT AS tests, sum(greatest(positives, 0))::BIGINT AS positives
FROM submission_states
WHERE is_after
GROUP BY report_date
