WITH entries AS (
    SELECT entity, report_date, greatest(update_date, DATE '2021-05-17') AS loaded,
        sum(greatest(tests, 0)) AS tests, sum(greatest(positives, 0)) AS positives
    FROM dated_submissions
    GROUP BY ALL
), days AS (
    SELECT entity, report_date, min(loaded) AS first_load FROM entries GROUP BY ALL
), loads AS (
    SELECT DISTINCT entity, loaded AS load_date FROM entries
), totals AS (
    SELECT days.entity, days.report_date, load_date,
        (sum(tests) FILTER (loaded < load_date))::BIGINT AS old_cum_tests, sum(tests)::BIGINT AS new_cum_tests,
        (sum(positives) FILTER (loaded < load_date))::BIGINT AS old_cum_positives,
        sum(positives)::BIGINT AS new_cum_positives
    FROM days
    JOIN loads ON loads.entity = days.entity AND load_date > first_load
    JOIN entries ON entries.entity = days.entity AND entries.report_date <= days.report_date AND loaded <= load_date
    GROUP BY ALL
)
SELECT * FROM totals WHERE old_cum_tests != new_cum_tests OR old_cum_positives != new_cum_positives
