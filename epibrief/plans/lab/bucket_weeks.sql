SELECT submission_id, entity, report_date, week_start, week_start + 6 AS week_end,
    strftime(week_start, '%b %-d-') || day(week_start + 6) AS week_label,
    strftime(week_start - 7, '%b %-d-') || day(week_start - 1) AS previous_week_label,
    CASE WHEN report_date + 7 <= max(report_date) OVER () THEN 'No' ELSE 'Yes' END AS current_week
FROM dated_submissions
WHERE week_start < (SELECT max(week_start) FROM dated_submissions)
QUALIFY report_date >= DATE '2021-01-23'
