-- The lab rows with an entity and a day, with missing positives and percent worked out.
WITH usable AS (
    SELECT * REPLACE (CASE WHEN isfinite(percent_positive) THEN percent_positive END AS percent_positive)
    FROM parsed_lab_reports
    WHERE entity IS NOT NULL AND report_date IS NOT NULL
),
counted AS (
    SELECT * REPLACE (
        coalesce(positives, TRY_CAST(round_even(tests * (percent_positive / 100), 0) AS BIGINT)) AS positives)
    FROM usable
)
SELECT * REPLACE (
    coalesce(percent_positive, round_even(positives / nullif(tests, 0) * 100 * 1000, 0) / 1000) AS percent_positive)
FROM counted
