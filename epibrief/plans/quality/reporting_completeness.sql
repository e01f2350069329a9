WITH areas AS (
    SELECT entity, coalesce(p.population, 0) AS people
    FROM entities
    LEFT JOIN population p USING (entity)
    WHERE entity NOT IN ('Nationwide', 'Repatriated travellers')
),
calendar AS (
    SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS report_date
    FROM dated_submissions
),
reported AS (
    SELECT DISTINCT report_date, entity, people FROM dated_submissions JOIN areas USING (entity) WHERE tests IS NOT NULL
)
SELECT report_date, count(entity) AS areas_reporting, (SELECT count(*) FROM areas) - count(entity) AS areas_missing,
    coalesce(sum(people), 0)::BIGINT AS population_covered,
    population_covered / nullif((SELECT sum(people) FROM areas), 0) AS coverage
FROM calendar
LEFT JOIN reported USING (report_date)
GROUP BY report_date
