-- The clamped submissions, plus a row of nulls for each entity and observed day without one.
WITH grid AS (
    SELECT entity, unnest((SELECT list(DISTINCT report_date) FROM clamp_corrections)) AS report_date
    FROM (SELECT DISTINCT entity FROM clamp_corrections)
)
SELECT *
FROM grid
LEFT JOIN clamp_corrections USING (entity, report_date)
