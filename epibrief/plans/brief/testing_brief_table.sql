WITH summary AS (
    SELECT *,
        CASE WHEN entity = 'Nationwide' THEN 2 WHEN sort_rank IS NULL THEN 3 ELSE 1 END AS section,
        replace(format('{:,.1f}', round_even(negatives_per_positive * 10, 0)::BIGINT / 10), ',', ' ') AS ratio,
        CASE WHEN round_even(positivity * 10000, 0) / 10000 < 0.001
            THEN format('{:,.2f}%', round_even(positivity * 100 * 100, 0)::BIGINT / 100)
            ELSE format('{:,.1f}%', round_even(positivity * 100 * 10, 0)::BIGINT / 10) END AS share,
        round_even(tests / 7 / nullif(population, 0) * 1000 * 100, 0)::BIGINT / 100 AS rate
    FROM seven_day_testing_summary
    LEFT JOIN entities USING (entity)
)
SELECT entity, row_number() OVER (ORDER BY section, sort_rank, entity) AS position,
    CASE WHEN section < 3 THEN entity END AS location,
    replace(format('{:,}', population), ',', ' ') AS population,
    replace(format('{:,}', tests), ',', ' ') AS tests,
    replace(format('{:,}', positives), ',', ' ') AS positives,
    replace(share, ',', ' ') AS positivity,
    ratio AS negatives_per_positive,
    CASE WHEN coalesce(summary.positives, 0) = 0 THEN 'No new cases in past 7 days'
        ELSE 'One positive for every ' || coalesce(ratio, 'NA') || ' tests conducted in the past 7 days'
    END AS interpretation,
    replace(format('{:,}', round_even(summary.tests / 7, 0)::BIGINT), ',', ' ') AS tests_per_day,
    replace(format('{:,.2f}', rate), ',', ' ') AS tests_per_1000
FROM summary
