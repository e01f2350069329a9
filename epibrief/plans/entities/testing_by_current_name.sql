WITH totals AS (
    SELECT coalesce(current_name, s.entity) AS entity, count(DISTINCT s.entity) AS names_merged,
        sum(greatest(tests, 0))::BIGINT AS cum_tests, sum(greatest(positives, 0))::BIGINT AS cum_positives
    FROM dated_submissions s
    LEFT JOIN resolve_entity_aliases ON old_name = s.entity
    GROUP BY 1
)
SELECT totals.*, round_even(cum_tests / nullif(p.population, 0) * 1000, 0)::BIGINT AS tests_per_1000
FROM totals
LEFT JOIN population p USING (entity)
