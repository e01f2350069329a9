WITH kept AS (
    SELECT * FROM case_days QUALIFY row_number() OVER (PARTITION BY entity ORDER BY report_date DESC) <= 7
),
cells AS (
    SELECT entity, report_date, unnest(['Total cases', 'Total new cases']) AS measure,
        unnest([total_cases, new_cases]) AS amount
    FROM kept
)
SELECT dense_rank() OVER (ORDER BY entity = 'Nationwide', sort_rank NULLS LAST, entity) AS position,
    CASE entity WHEN 'Nationwide' THEN 'Total' ELSE entity END AS location,
    (dense_rank() OVER (ORDER BY report_date, measure))::INTEGER AS column_no,
    measure || strftime(report_date, ', %B %d, %Y') AS header,
    format('{:,}', amount) AS cell
FROM cells
LEFT JOIN entities USING (entity)
