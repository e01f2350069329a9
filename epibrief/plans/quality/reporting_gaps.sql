WITH reported AS (
    SELECT DISTINCT entity, report_date, true AS has_report FROM dated_submissions WHERE tests IS NOT NULL
),
grid AS (
    SELECT entity, unnest((SELECT list(DISTINCT report_date) FROM dated_submissions)) AS report_date
    FROM (SELECT DISTINCT entity FROM reported)
),
cells AS (
    SELECT *, count(has_report) OVER (PARTITION BY entity ORDER BY report_date) AS reports_so_far
    FROM grid
    LEFT JOIN reported USING (entity, report_date)
)
SELECT entity, min(report_date) AS gap_start, max(report_date) AS gap_end, count(*) AS days_missed,
    gap_end = (SELECT max(report_date) FROM dated_submissions) AS is_open
FROM cells
WHERE has_report IS NULL AND reports_so_far > 0
GROUP BY entity, reports_so_far
