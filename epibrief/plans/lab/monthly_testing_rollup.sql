SELECT ['entity_month', 'entity', 'month', 'total'][grouping(name, month) + 1] AS grain,
    coalesce(name, 'Nationwide') AS entity, coalesce(month, 'all') AS period, count(*) AS submissions,
    CASE WHEN count(t) = count(*) THEN coalesce(sum(t), 0) END::BIGINT AS tests,
    CASE WHEN count(p) = count(*) THEN coalesce(sum(p), 0) END::BIGINT AS positives,
    coalesce(sum(t), 0)::BIGINT AS known_tests, coalesce(sum(p), 0)::BIGINT AS known_positives,
    positives / nullif(tests, 0) AS positivity
FROM (SELECT entity AS name, strftime(report_date, '%Y-%m') AS month, tests AS t, positives AS p FROM dated_submissions)
GROUP BY CUBE (name, month)
