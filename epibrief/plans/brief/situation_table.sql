SELECT row_number() OVER (ORDER BY entity = 'Nationwide', sort_rank NULLS LAST, entity, row_id) AS position,
    CASE entity WHEN 'Nationwide' THEN 'Total' ELSE entity END AS location,
    format('{:,}', total_cases) AS total_cases,
    format('{:,}', new_cases) AS new_cases,
    new_cases_per_100k,
    format('{:,}', active_cases) AS active_cases,
    format('{:,}', total_deaths) AS total_deaths,
    format('{:,}', cum_tests) AS cum_tests,
    format('{:,.1f}%', round_even(cum_positivity * 100 * 10, 0)::BIGINT / 10) AS cum_positivity,
    cum_tests_per_1000,
    format('{:,.1f}', round_even(negatives_per_positive * 10, 0)::BIGINT / 10) AS negatives_per_positive,
    format('{:,}', round_even(tests_per_day, 0)::BIGINT) AS tests_per_day,
    round_even(tests_per_1000 * 100, 0) / 100 AS tests_per_1000,
    format('{:,.1f}%', round_even(week_positivity * 100 * 10, 0)::BIGINT / 10) AS week_positivity
FROM situation_figures
LEFT JOIN entities USING (entity)
