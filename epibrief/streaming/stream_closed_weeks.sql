WITH timed AS (
    SELECT *, CASE
        WHEN greatest(report_date, update_date) > week_start + 8 THEN 'late'
        WHEN max(report_date) OVER () > week_start + 8 THEN 'final' END AS status
    FROM dated_submissions
    WHERE entity NOT IN ('Nationwide', 'Repatriated')
),
sums AS (
    SELECT entity, week_start, status, count(*) AS days_reported,
        CASE WHEN count(tests) = count(*) THEN sum(tests) END::BIGINT AS tests,
        CASE WHEN count(positives) = count(*) THEN sum(positives) END::BIGINT AS positives
    FROM timed
    WHERE status IS NOT NULL
    GROUP BY ALL
)
SELECT *, round_even(positives / nullif(tests, 0) * 10000, 0) / 10000 AS positivity,
    round_even(tests / days_reported, 0)::BIGINT AS tests_per_day
FROM sums
