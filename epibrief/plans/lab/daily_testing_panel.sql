WITH days AS (
    SELECT entity, report_date,
        count(tests) AS reports,
        coalesce(sum(tests), 0)::BIGINT AS day_tests,
        CASE WHEN count(tests) = count(tests + positives)
            THEN coalesce(sum(positives) FILTER (tests IS NOT NULL), 0) END::BIGINT AS day_positives,
        any_value(percent_positive) FILTER (tests IS NOT NULL) AS own_percent,
        coalesce(sum(positives), 0) AS all_positives
    FROM gridded_submissions
    GROUP BY ALL
)
SELECT entity, report_date, day_tests AS tests, day_positives AS positives,
    CASE reports WHEN 0 THEN 0 WHEN 1 THEN own_percent
        ELSE round_even(day_positives / nullif(day_tests, 0) * 100 * 1000, 0) / 1000 END AS percent_positive,
    (sum(day_tests) OVER so_far)::BIGINT AS cum_tests,
    (sum(all_positives) OVER so_far)::BIGINT AS cum_positives,
    CASE WHEN reports = 0 THEN 1 END AS carried_forward
FROM days
WINDOW so_far AS (PARTITION BY entity ORDER BY report_date)
