WITH sums AS (
    SELECT entity, window_start, window_start + 6 AS window_end, count(*) AS submissions,
        CASE WHEN count(tests) = count(*) THEN sum(tests) END::BIGINT AS tests,
        CASE WHEN count(positives) = count(*) THEN sum(positives) END::BIGINT AS positives
    FROM (SELECT *, report_date - unnest(range(7))::INTEGER AS window_start FROM dated_submissions)
    GROUP BY ALL
)
SELECT sums.*, positives / nullif(tests, 0) AS positivity,
    tests / nullif(p.population, 0) * 1000 AS weekly_tests_per_1000
FROM sums
LEFT JOIN population p USING (entity)
