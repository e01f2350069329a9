WITH case_weeks AS (
    SELECT entity, week_start, CASE WHEN count(new_cases) = count(*) THEN sum(new_cases) END::BIGINT AS cases
    FROM case_days
    GROUP BY ALL
),
lab_weeks AS (
    SELECT entity, week_start, CASE WHEN count(tests) = count(*) THEN sum(tests) END::BIGINT AS tests,
        CASE WHEN count(positives) = count(*) THEN sum(positives) END::BIGINT AS positives
    FROM dated_submissions
    GROUP BY ALL
)
SELECT entity, week_start,
    CASE WHEN c.entity IS NULL THEN 'lab' WHEN l.entity IS NULL THEN 'cases' ELSE 'both' END AS found_in,
    cases, tests, positives, cases / nullif(positives, 0) AS cases_per_positive
FROM case_weeks c
FULL JOIN lab_weeks l USING (entity, week_start)
WHERE entity <> 'Nationwide'
