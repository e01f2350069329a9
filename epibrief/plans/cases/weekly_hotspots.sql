WITH weeks AS (
    SELECT week_start, entity, sum(new_cases)::BIGINT AS cases, p.population
    FROM case_days
    JOIN population p USING (entity)
    WHERE week_start < (SELECT max(week_start) FROM case_days) AND entity <> 'Nationwide' AND p.population > 0
    GROUP BY ALL
),
rates AS (
    SELECT *, cases / population * 100000 AS cases_per_100k FROM weeks WHERE cases IS NOT NULL
)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY cases_per_100k DESC, entity))::INTEGER AS place,
    entity, cases, population, cases_per_100k
FROM rates
QUALIFY place <= 10
