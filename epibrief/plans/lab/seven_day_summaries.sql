-- The seven-day summary of every run date with data, and of the current run date in any case.
WITH windows AS (
    SELECT *, report_date + unnest(range(2, 9))::INTEGER AS run_date FROM clean_lab_reports
),
sums AS (
    SELECT run_date, entity, count(*) AS days_reported,
        CASE WHEN count(tests) = count(*) THEN sum(tests) END::BIGINT AS tests,
        CASE WHEN count(positives) = count(*) THEN sum(positives) END::BIGINT AS positives
    FROM windows
    GROUP BY ALL
),
areas AS (
    SELECT *, round_even(tests / days_reported * 10000, 0) / 10000 AS tests_per_day FROM sums
),
nation AS (
    SELECT run_date, 'Nationwide' AS entity, coalesce(sum(days_reported), 0)::BIGINT AS days_reported,
        CASE WHEN count(a.tests) = count(a.entity) THEN coalesce(sum(a.tests), 0) END::BIGINT AS tests,
        CASE WHEN count(a.positives) = count(a.entity) THEN coalesce(sum(a.positives), 0) END::BIGINT AS positives,
        CASE WHEN count(a.tests) = count(a.entity)
            THEN coalesce(sum(round(a.tests_per_day * 10000)), 0) / 10000 END AS tests_per_day
    FROM (SELECT run_date FROM areas UNION SELECT DATE '2021-05-20')
    LEFT JOIN areas a USING (run_date)
    GROUP BY run_date
)
SELECT run_date, entity, p.population, days_reported, tests, positives,
    round_even(positives / nullif(tests, 0) * 10000, 0) / 10000 AS positivity,
    round_even((tests - positives) / nullif(positives, 0) * 10000, 0) / 10000 AS negatives_per_positive,
    tests_per_day,
    round_even(tests_per_day / nullif(p.population, 0) * 1000 * 10000, 0) / 10000 AS tests_per_1000
FROM areas
LEFT JOIN population p USING (entity)
UNION ALL
SELECT run_date, entity, p.population, days_reported, tests, positives, positives / nullif(tests, 0),
    (tests - positives) / nullif(positives, 0), tests_per_day, tests_per_day / nullif(p.population, 0) * 1000
FROM nation
LEFT JOIN population p USING (entity)
