WITH this AS (
    SELECT 'thisweek' AS period, week_no, week_start, week_label
    FROM weekly_testing_history
    ORDER BY week_no DESC, week_start DESC
    LIMIT 1
),
prior AS (
    SELECT 'lastweek', week_no, week_start, week_label
    FROM weekly_testing_history
    WHERE week_no = (SELECT week_no - 1 FROM this) AND week_start < (SELECT week_start FROM this)
    ORDER BY week_start DESC
    LIMIT 1
)
SELECT * FROM this UNION ALL SELECT * FROM prior
