WITH kept AS (
    SELECT * FROM dated_cases WHERE entity = 'Nationwide' ORDER BY report_date DESC, row_id DESC LIMIT 14
),
points AS (
    SELECT *, (row_number() OVER (ORDER BY report_date, row_id))::INTEGER AS point_no FROM kept
)
SELECT unnest(['new_cases', 'new_deaths', 'active_cases']) AS measure, point_no, report_date,
    strftime(report_date, '%b-%d') AS label, unnest([new_cases, new_deaths, active_cases]) AS amount
FROM points
