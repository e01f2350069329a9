WITH last_days AS (
    SELECT entity,
        (SELECT max(report_date) FROM dated_cases c WHERE c.entity = e.entity) AS last_case_date,
        (SELECT max(report_date) FROM dated_submissions s WHERE s.entity = e.entity) AS last_lab_date
    FROM entities e
    WHERE entity NOT IN ('Nationwide', 'Repatriated travellers')
),
lags AS (
    SELECT entity,
        last_case_date, ((SELECT max(report_date) FROM dated_cases) - last_case_date)::INTEGER AS case_days_behind,
        last_lab_date, ((SELECT max(report_date) FROM dated_submissions) - last_lab_date)::INTEGER AS lab_days_behind
    FROM last_days
)
SELECT *
FROM lags
WHERE last_case_date IS NULL OR last_lab_date IS NULL OR case_days_behind > 0 OR lab_days_behind > 1
