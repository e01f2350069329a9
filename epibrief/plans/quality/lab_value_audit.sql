SELECT entity, count(*) AS row_count,
    count(*) FILTER (report_date IS NULL) AS undated,
    count(*) FILTER (tests IS NULL) AS no_tests,
    count(*) FILTER (positives IS NULL AND share IS NOT NULL) AS percent_only,
    count(*) FILTER (positives IS NOT NULL AND share IS NULL) AS count_only,
    count(*) FILTER (positives IS NULL AND share IS NULL) AS no_result,
    count(*) FILTER (tests < 0 OR positives < 0) AS negative,
    count(*) FILTER (tests >= 0 AND positives > tests) AS above_tests,
    count(*) FILTER (tests > 0 AND abs(share - positives / nullif(tests, 0) * 100) > 0.5) AS contradictory
FROM (SELECT *, CASE WHEN NOT isnan(percent_positive) THEN percent_positive END AS share FROM parsed_lab_reports)
WHERE entity IS NOT NULL
GROUP BY entity
