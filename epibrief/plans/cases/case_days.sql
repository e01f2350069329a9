-- The last entry for each entity and day.
SELECT *
FROM dated_cases
QUALIFY row_id = max(row_id) OVER (PARTITION BY entity, report_date)
