SELECT entity, report_date, new_cases,
    (sum(new_cases) OVER last_week)::BIGINT AS cases_7d,
    (count(new_cases) OVER last_week)::INTEGER AS days_known,
    round_even(new_cases / nullif(p.population, 0) * 100000 * 10, 0) / 10 AS daily_per_100k,
    round_even(cases_7d / nullif(p.population, 0) * 100000 * 10, 0) / 10 AS weekly_per_100k
FROM case_days
LEFT JOIN population p USING (entity)
WINDOW last_week AS (PARTITION BY entity ORDER BY report_date RANGE INTERVAL 6 DAYS PRECEDING)
