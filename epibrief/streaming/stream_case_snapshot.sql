SELECT entity, report_date, row_id, total_cases, new_cases, active_cases, total_deaths,
    round_even(new_cases / nullif(p.population, 0) * 100000 * 10, 0) / 10 AS new_cases_per_100k
FROM dated_cases
LEFT JOIN population p USING (entity)
QUALIFY row_number() OVER (PARTITION BY entity ORDER BY report_date DESC, row_id DESC) = 1
