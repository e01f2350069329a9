WITH totals AS (
    SELECT is_after, entity, report_date - dayofweek(report_date)::INTEGER AS week_start, count(*) AS submissions,
        CASE WHEN count(tests) = count(*) THEN sum(tests) END::BIGINT AS tests,
        CASE WHEN count(positives) = count(*) THEN sum(positives) END::BIGINT AS positives
    FROM submission_states
    GROUP BY ALL
)
SELECT entity, week_start,
    coalesce(b.submissions, 0) AS submissions_before, coalesce(a.submissions, 0) AS submissions_after,
    if(submissions_before = 0, 0, b.tests) AS tests_before, if(submissions_after = 0, 0, a.tests) AS tests_after,
    if(submissions_before = 0, 0, b.positives) AS positives_before,
    if(submissions_after = 0, 0, a.positives) AS positives_after
FROM (SELECT * FROM totals WHERE NOT is_after) b
FULL JOIN (SELECT * FROM totals WHERE is_after) a USING (entity, week_start)
WHERE submissions_before <> submissions_after
    OR tests_before IS DISTINCT FROM tests_after
    OR positives_before IS DISTINCT FROM positives_after
