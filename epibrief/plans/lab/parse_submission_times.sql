SELECT submission_id, report_date, second_of_day, reported_ts, update_date
FROM parsed_lab_reports
