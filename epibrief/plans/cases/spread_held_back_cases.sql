WITH pools AS (
    SELECT *,
        min(report_date) FILTER ((update_flag = 'FALSE' AND new_cases = 0) IS NOT TRUE)
            OVER (PARTITION BY entity ORDER BY report_date DESC) AS next_update
    FROM case_days
),
shares AS (
    SELECT *, count(*) OVER pool AS days_pooled, (sum(new_cases) OVER pool)::BIGINT AS cases,
        row_number() OVER (pool ORDER BY report_date DESC) AS recency
    FROM pools
    WINDOW pool AS (PARTITION BY entity, next_update)
)
SELECT entity, report_date, new_cases,
    CASE WHEN cases > 0 THEN cases // days_pooled + (recency <= cases % days_pooled)::INTEGER ELSE new_cases END
        AS spread_cases,
    days_pooled
FROM shares
