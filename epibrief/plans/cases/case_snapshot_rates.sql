SELECT row_id, entity, report_date, total_cases, new_cases, active_cases, total_deaths, new_deaths, p.population,
    round_even(new_cases / nullif(p.population, 0) * 100000 * 10, 0) / 10 AS new_cases_per_100k
FROM dated_cases
LEFT JOIN population p USING (entity)
QUALIFY report_date = max(report_date) OVER ()
