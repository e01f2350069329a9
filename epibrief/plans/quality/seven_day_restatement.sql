WITH windows AS (
    SELECT *, report_date + unnest(range(2, 9))::INTEGER AS run_date FROM dated_submissions
)
SELECT run_date, entity, count(*) FILTER (NOT is_known) AS late_submissions,
    CASE WHEN NOT bool_or(is_known AND tests IS NULL)
        THEN coalesce(sum(tests) FILTER (is_known), 0) END::BIGINT AS tests_known,
    CASE WHEN count(tests) = count(*) THEN sum(tests) END::BIGINT AS tests_final,
    CASE WHEN NOT bool_or(is_known AND positives IS NULL)
        THEN coalesce(sum(positives) FILTER (is_known), 0) END::BIGINT AS positives_known,
    CASE WHEN count(positives) = count(*) THEN sum(positives) END::BIGINT AS positives_final
FROM (SELECT *, coalesce(update_date <= run_date, true) AS is_known FROM windows)
WHERE run_date <= DATE '2021-05-20'
GROUP BY run_date, entity
HAVING late_submissions > 0
