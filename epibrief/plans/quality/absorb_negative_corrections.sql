WITH days AS (
    SELECT entity, report_date, coalesce(sum(tests), 0)::BIGINT AS net_tests FROM dated_submissions GROUP BY ALL
),
net AS (
    SELECT *, (sum(net_tests) OVER (PARTITION BY entity ORDER BY report_date))::BIGINT AS net_cum FROM days
),
adjusted AS (
    SELECT *, greatest(min(net_cum) OVER (PARTITION BY entity ORDER BY report_date DESC), 0) AS adjusted_cum FROM net
)
SELECT entity, report_date, net_tests, net_cum,
    adjusted_cum - lag(adjusted_cum, 1, 0) OVER (PARTITION BY entity ORDER BY report_date) AS adjusted_tests,
    adjusted_cum
FROM adjusted
