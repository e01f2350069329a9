SELECT DATE '2021-05-20' AS run_date, '20MAY2021' AS run_stamp, *
FROM (
    SELECT 'situation_table' AS dataset, count(*) AS row_count FROM situation_table
    UNION ALL SELECT 'recent_days_matrix', count(*) FROM recent_days_matrix
    UNION ALL SELECT 'care_home_deaths_table', count(*) FROM care_home_deaths_table
    UNION ALL SELECT 'national_trend_series', count(*) FROM national_trend_series
    UNION ALL SELECT 'trend_value_range', count(*) FROM trend_value_range
)
