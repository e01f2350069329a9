WITH sums AS (
    SELECT entity, week_start, count(*) AS days_reported,
        CASE WHEN count(tests) = count(*) THEN sum(tests) END::BIGINT AS tests,
        CASE WHEN count(positives) = count(*) THEN sum(positives) END::BIGINT AS positives
    FROM dated_submissions
    GROUP BY ALL
)
SELECT *, round_even(positives / nullif(tests, 0) * 10000, 0) / 10000 AS positivity,
    round_even(tests / days_reported, 0)::BIGINT AS tests_per_day
FROM sums
