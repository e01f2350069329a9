WITH names AS (
    SELECT 'lab_reports' AS feed, entity, count(*) AS row_count FROM lab_reports GROUP BY entity
    UNION ALL
    SELECT 'daily_cases', entity, count(*) FROM daily_cases GROUP BY entity
)
SELECT *, (
    SELECT min(e.entity)
    FROM entities e
    WHERE lower(trim(nfc_normalize(e.entity), ' ')) = lower(trim(nfc_normalize(names.entity), ' '))
) AS suggestion
FROM names
WHERE entity IS NOT NULL AND entity NOT IN (SELECT entity FROM entities)
