WITH measures AS (
    SELECT entity = 'Nationwide' AS is_total, report_date,
        unnest(['total_cases', 'new_cases', 'total_deaths', 'new_deaths', 'active_cases']) AS measure,
        unnest([total_cases, new_cases, total_deaths, new_deaths, active_cases]) AS amount
    FROM case_days
)
SELECT report_date, measure, any_value(amount) FILTER (is_total) AS published,
    coalesce(sum(amount) FILTER (NOT is_total), 0)::BIGINT AS summed,
    count(amount) FILTER (NOT is_total) AS entities_counted, published - summed AS difference
FROM measures
GROUP BY report_date, measure
