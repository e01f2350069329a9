SELECT row_id, entity, dated_at::DATE AS report_date,
    unnest([1, 2, 3, 4, 5, 6]) AS measure_no,
    unnest(['total_cases', 'total_recovered', 'total_deaths', 'new_cases', 'new_deaths', 'active_cases']) AS measure,
    unnest([total_cases, total_recovered, total_deaths, new_cases, new_deaths, active_cases]) AS amount
FROM daily_cases
