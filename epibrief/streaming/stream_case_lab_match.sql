SELECT entity, report_date, submission_id, row_id, tests, positives, new_cases
FROM parsed_lab_reports
JOIN dated_cases USING (entity, report_date)
