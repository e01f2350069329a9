SELECT unnest(['new_cases', 'new_deaths', 'active_cases']) AS measure, 0::BIGINT AS lower_limit,
    unnest([max(new_cases), max(new_deaths), max(active_cases)]) AS upper_limit
FROM daily_cases
