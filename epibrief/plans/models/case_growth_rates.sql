WITH points AS (
    SELECT entity, new_cases, report_date - max(report_date) OVER () AS day FROM case_days
)
SELECT entity, count(*)::INTEGER AS points, exp(regr_slope(ln(new_cases + 1), day)) AS daily_factor,
    exp(regr_intercept(ln(new_cases + 1), day)) AS fitted_level
FROM points
WHERE day >= -13 AND new_cases >= 0
GROUP BY entity
HAVING count(*) >= 3
