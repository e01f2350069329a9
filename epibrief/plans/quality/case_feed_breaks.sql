WITH measures AS (
    SELECT entity, report_date, unnest(['cases', 'deaths']) AS measure,
        unnest([total_cases, total_deaths]) AS total, unnest([new_cases, new_deaths]) AS reported_new
    FROM case_days
)
SELECT m.entity, m.report_date, m.measure, p.total AS previous_total, m.total, m.reported_new,
    m.total - p.total - m.reported_new AS difference
FROM measures m
JOIN measures p ON p.entity = m.entity AND p.measure = m.measure AND p.report_date = m.report_date - 1
WHERE difference <> 0
