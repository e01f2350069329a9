WITH expected AS (
    SELECT entity, coalesce(code, entity) AS code, (
        SELECT total_deaths FROM case_snapshot_rates s WHERE s.entity = e.entity ORDER BY row_id DESC LIMIT 1
    ) AS deaths
    FROM entities e
    WHERE entity <> 'Repatriated travellers'
),
compared AS (
    SELECT entity, code, count(is_return) AS returns,
        min(c.care_deaths) AS lowest, max(c.care_deaths) AS highest, deaths
    FROM expected
    FULL JOIN (SELECT *, true AS is_return FROM care_deaths) c USING (code)
    GROUP BY ALL
)
SELECT entity, code,
    CASE WHEN entity IS NULL THEN 'unknown_code'
        WHEN returns = 0 THEN 'no_return'
        WHEN highest IS NULL THEN 'no_count'
        WHEN lowest < highest THEN 'conflicting'
        WHEN highest > deaths THEN 'above_total_deaths'
        WHEN returns > 1 THEN 'repeated' END AS problem,
    returns, lowest, highest, deaths AS total_deaths
FROM compared
WHERE problem IS NOT NULL
