WITH grid AS (
    SELECT entity, unnest((SELECT list(DISTINCT report_date) FROM case_days)) AS report_date
    FROM (SELECT DISTINCT entity FROM case_days)
)
SELECT entity, report_date, row_id IS NOT NULL AS has_row,
    last_value(total_cases IGNORE NULLS) OVER so_far AS total_cases,
    last_value(total_deaths IGNORE NULLS) OVER so_far AS total_deaths,
    last_value(active_cases IGNORE NULLS) OVER so_far AS active_cases
FROM grid
LEFT JOIN case_days USING (entity, report_date)
WINDOW so_far AS (PARTITION BY entity ORDER BY report_date)
