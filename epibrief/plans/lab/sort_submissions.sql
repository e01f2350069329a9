SELECT row_number() OVER (ORDER BY entity NULLS LAST, reported_ts NULLS LAST, submission_id) AS position,
    submission_id, entity, reported_ts, tests
FROM parsed_lab_reports
