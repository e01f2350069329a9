SELECT entity, code, sort_rank, p.population, e.entity IS NOT NULL AS is_listed,
    coalesce(p.population > 0, false) AS has_population,
    row_number() OVER (ORDER BY entity = 'Nationwide', sort_rank NULLS LAST, entity) AS position
FROM entities e
FULL JOIN population p USING (entity)
