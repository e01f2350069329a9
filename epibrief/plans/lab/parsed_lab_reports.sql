-- Every lab row with the dates and the time that its texts hold.
WITH parts AS (
    SELECT *,
        CASE WHEN regexp_matches(reported_at, '^\d{4}(-\d\d-|/\d\d/)\d\d') AND reported_at NOT LIKE '0000%'
            THEN TRY_CAST(replace(reported_at[:10], '/', '-') AS DATE) END AS report_date,
        CASE WHEN regexp_matches(updated_at, '^\d{4}(-\d\d-|/\d\d/)\d\d') AND updated_at NOT LIKE '0000%'
            THEN TRY_CAST(replace(updated_at[:10], '/', '-') AS DATE) END AS update_date,
        TRY_CAST(string_split(regexp_extract(reported_at[11:], '\d\d:\d\d:\d\d'), ':') AS INTEGER[]) AS clock
    FROM lab_reports
)
SELECT * EXCLUDE (clock),
    CASE WHEN clock[1] < 24 AND clock[2] < 60 AND clock[3] < 60
        THEN clock[1] * 3600 + clock[2] * 60 + clock[3] END AS second_of_day,
    report_date + to_seconds(second_of_day) AS reported_ts,
    report_date - dayofweek(report_date)::INTEGER AS week_start
FROM parts
