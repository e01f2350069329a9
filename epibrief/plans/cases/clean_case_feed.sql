SELECT row_id, entity_id, entity, report_date,
    row_id = max(row_id) OVER (PARTITION BY entity, report_date) AS is_latest_entry,
    update_flag, total_cases, total_recovered, total_deaths, new_cases, new_deaths, active_cases
FROM dated_cases
