SELECT DISTINCT submission_id, entity, reported_at, tests, positives, percent_positive
FROM lab_reports
