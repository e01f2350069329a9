WITH cut_off AS (
    SELECT max(report_date) - 1 AS day FROM clean_lab_reports
),
parts AS (
    SELECT entity,
        sum(CASE WHEN report_date <= (SELECT day FROM cut_off) AND tests > 0 THEN tests ELSE 0 END) AS tests,
        sum(CASE WHEN report_date <= (SELECT day FROM cut_off) AND positives > 0 THEN positives ELSE 0 END) AS positives
    FROM clean_lab_reports
    GROUP BY entity
    UNION ALL
    SELECT 'Repatriated', 76, 13
)
SELECT entity, (SELECT day FROM cut_off) AS report_date,
    tests::BIGINT AS cum_tests, positives::BIGINT AS cum_positives, positives / nullif(tests, 0) AS positivity,
    round_even(tests / nullif(p.population, 0) * 1000, 0)::BIGINT AS tests_per_1000
FROM (SELECT * FROM parts UNION ALL SELECT 'Nationwide', sum(tests), sum(positives) FROM parts)
LEFT JOIN population p USING (entity)
WHERE (SELECT day FROM cut_off) IN (SELECT report_date FROM clean_lab_reports)
