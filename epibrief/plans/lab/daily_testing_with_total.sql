WITH parts AS (
    SELECT * FROM daily_testing_panel
    UNION ALL
    SELECT 'Repatriated', DATE '2020-01-01', 76, 13, 17.105::DOUBLE, 76, 13, NULL
    UNION ALL
    SELECT DISTINCT 'Repatriated', report_date, 0, 0, 0, 76, 13, 1
    FROM daily_testing_panel
    WHERE report_date <> DATE '2020-01-01'
),
sums AS (
    SELECT 'Nationwide' AS entity, report_date, sum(tests)::BIGINT AS tests,
        CASE WHEN count(positives) = count(*) THEN sum(positives) END::BIGINT AS positives,
        sum(cum_tests)::BIGINT AS cum_tests, sum(cum_positives)::BIGINT AS cum_positives
    FROM parts
    GROUP BY report_date
),
whole AS (
    SELECT * FROM parts
    UNION ALL BY NAME
    SELECT *, round_even(positives / nullif(tests, 0) * 100 * 1000, 0) / 1000 AS percent_positive FROM sums
)
SELECT entity, report_date,
    row_number() OVER (
        PARTITION BY report_date ORDER BY entity = 'Nationwide', entity = 'Repatriated', sort_rank NULLS LAST, entity
    ) AS position,
    tests, positives, percent_positive, cum_tests, cum_positives, carried_forward
FROM whole
LEFT JOIN entities USING (entity)
