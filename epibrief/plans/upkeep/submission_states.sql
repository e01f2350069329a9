-- The submissions that count before and after the revisions, once each.
WITH states AS (
    SELECT DISTINCT *, false AS is_after FROM lab_reports
    UNION ALL BY NAME
    SELECT *, true AS is_after FROM merge_lab_revisions
)
SELECT is_after, revision_id, entity, TRY_CAST(replace(reported_at[:10], '/', '-') AS DATE) AS report_date, tests,
    coalesce(positives, TRY_CAST(round_even(tests * (percent_positive / 100), 0) AS BIGINT)) AS positives
FROM (SELECT * REPLACE (CASE WHEN isfinite(percent_positive) THEN percent_positive END AS percent_positive) FROM states)
WHERE entity IS NOT NULL AND report_date IS NOT NULL
    AND regexp_matches(reported_at, '^\d{4}(-\d\d-|/\d\d/)\d\d') AND reported_at NOT LIKE '0000%'
