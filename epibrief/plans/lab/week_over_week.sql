SELECT this.entity, this.week_start AS this_week_start, prior.week_start AS last_week_start,
    this.tests_per_day AS tests_per_day_thisweek, prior.tests_per_day AS tests_per_day_lastweek,
    this.positivity AS positivity_thisweek, prior.positivity AS positivity_lastweek,
    (this.tests_per_day - prior.tests_per_day) / nullif(prior.tests_per_day, 0) AS change_in_tests,
    (this.positivity - prior.positivity) / nullif(prior.positivity, 0) AS change_in_positivity
FROM weekly_testing_history this
LEFT JOIN weekly_testing_history prior ON prior.entity = this.entity AND prior.week_no = this.week_no - 1
QUALIFY this.week_no = max(this.week_no) OVER (PARTITION BY this.entity)
