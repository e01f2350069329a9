SELECT * REPLACE (
    CASE WHEN tests < 0 THEN 0 ELSE tests END AS tests,
    CASE WHEN positives < 0 THEN 0 ELSE positives END AS positives,
    CASE WHEN tests < 0 OR positives < 0 THEN 0
        WHEN tests IS NOT NULL AND positives IS NOT NULL THEN percent_positive END AS percent_positive)
FROM clean_lab_reports
