SELECT submission_id, entity, report_date, tests, positives, percent_positive
FROM dated_submissions
WHERE entity NOT IN ('Nationwide', 'Repatriated')
