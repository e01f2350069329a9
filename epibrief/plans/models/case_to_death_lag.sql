WITH lags AS (
    SELECT c.entity, (d.report_date - c.report_date)::INTEGER AS lag_days, count(*)::INTEGER AS pairs,
        corr(c.new_cases, d.new_deaths) AS correlation,
        sum(d.new_deaths) / nullif(sum(c.new_cases), 0) AS fatality_ratio
    FROM case_days c
    JOIN case_days d ON d.entity = c.entity AND d.report_date - c.report_date BETWEEN 0 AND 28
    WHERE c.new_cases IS NOT NULL AND d.new_deaths IS NOT NULL
    GROUP BY ALL
),
best AS (
    SELECT *
    FROM lags
    WHERE pairs >= 28 AND isfinite(correlation) AND correlation > 0.000001
    QUALIFY max(correlation) OVER (PARTITION BY entity) - correlation <= 0.000000001
)
SELECT * FROM best QUALIFY lag_days = min(lag_days) OVER (PARTITION BY entity)
