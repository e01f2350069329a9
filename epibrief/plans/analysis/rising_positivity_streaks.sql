WITH weeks AS (
    SELECT w.entity, w.week_start, w.positivity, p.positivity AS previous,
        coalesce(w.positivity > p.positivity, false) AS is_rise
    FROM weekly_testing_summary w
    LEFT JOIN weekly_testing_summary p ON p.entity = w.entity AND p.week_start = w.week_start - 7
),
runs AS (
    SELECT *, count(*) FILTER (NOT is_rise) OVER (PARTITION BY entity ORDER BY week_start) AS run FROM weeks
)
SELECT entity, min(week_start) AS first_week, max(week_start) AS last_week, count(*)::INTEGER AS rises,
    arg_min(previous, week_start) AS positivity_before, arg_max(positivity, week_start) AS positivity_after
FROM runs
WHERE is_rise
GROUP BY entity, run
HAVING count(*) >= 3
