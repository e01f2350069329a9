WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY entity, report_date, submission_id) AS place
    FROM gridded_submissions
),
summed AS (
    SELECT entity, report_date, place,
        CASE WHEN bool_and(tests IS NOT NULL) OVER so_far THEN sum(tests) OVER so_far END AS tests,
        CASE WHEN bool_and(positives IS NOT NULL) OVER so_far THEN sum(positives) OVER so_far END AS positives
    FROM numbered
    WINDOW so_far AS (PARTITION BY entity ORDER BY place)
)
SELECT entity, report_date,
    (last_value(tests IGNORE NULLS) OVER (ORDER BY place))::BIGINT AS cum_tests,
    (last_value(positives IGNORE NULLS) OVER (ORDER BY place))::BIGINT AS cum_positives
FROM summed
QUALIFY place = max(place) OVER (PARTITION BY entity, report_date)
