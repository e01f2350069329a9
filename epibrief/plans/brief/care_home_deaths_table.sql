SELECT row_number() OVER (
        ORDER BY entity = 'Nationwide', sort_rank NULLS LAST, entity, row_id, c.care_deaths NULLS LAST
    ) AS position,
    entity, e.code AS province, format('{:,}', s.population) AS population,
    format('{:,}', s.total_deaths) AS total_deaths, format('{:,}', c.care_deaths) AS care_deaths
FROM case_snapshot_rates s
LEFT JOIN entities e USING (entity)
LEFT JOIN care_deaths c ON c.code = coalesce(e.code, s.entity)
WHERE entity <> 'Repatriated travellers'
