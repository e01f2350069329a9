SELECT entity, week_start,
    format('{:,.1f}%', round_even(positivity * 100 * 10, 0)::BIGINT / 10) AS positivity_text,
    (SELECT 'Percent Positivity (' || week_label || ')' FROM period_labels WHERE period = 'thisweek') AS header
FROM weekly_testing_history
QUALIFY week_no = max(week_no) OVER (PARTITION BY entity)
