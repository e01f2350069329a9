WITH weeks AS (
    SELECT *, report_date - dayofweek(report_date)::INTEGER AS week_start FROM clean_lab_reports
),
sums AS (
    SELECT entity, week_start, count(*) AS days_reported,
        CASE WHEN count(tests) = count(*) THEN sum(tests) END::BIGINT AS tests,
        CASE WHEN count(positives) = count(*) THEN sum(positives) END::BIGINT AS positives
    FROM weeks
    WHERE week_start < (SELECT max(week_start) FROM weeks) AND report_date >= DATE '2021-01-23'
    GROUP BY ALL
),
areas AS (
    SELECT *, round_even(tests / days_reported, 0)::BIGINT AS tests_per_day,
        round_even(positives / nullif(tests, 0) * 10000, 0) / 10000 AS positivity
    FROM sums
),
nation AS (
    SELECT 'Nationwide' AS entity, week_start, sum(days_reported)::BIGINT AS days_reported,
        CASE WHEN count(tests) = count(*) THEN sum(tests) END::BIGINT AS tests,
        CASE WHEN count(positives) = count(*) THEN sum(positives) END::BIGINT AS positives,
        CASE WHEN count(tests_per_day) = count(*) THEN sum(tests_per_day) END::BIGINT AS tests_per_day
    FROM areas
    GROUP BY week_start
)
SELECT entity, week_start, strftime(week_start, '%b %-d-') || day(week_start + 6) AS week_label,
    days_reported, tests, positives, tests - positives AS negatives, positivity, tests_per_day
FROM (SELECT * FROM areas UNION ALL SELECT *, positives / nullif(tests, 0) FROM nation)
