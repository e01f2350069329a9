-- Walks backwards from the names that were never replaced, so loops are never entered.
WITH RECURSIVE resolved AS (
    SELECT old_name, new_name AS current_name, 1 AS hops
    FROM entity_aliases
    WHERE new_name NOT IN (SELECT old_name FROM entity_aliases)
    UNION ALL
    SELECT a.old_name, r.current_name, r.hops + 1
    FROM entity_aliases a
    JOIN resolved r ON a.new_name = r.old_name
)
SELECT old_name, current_name, hops,
    CASE WHEN hops IS NULL THEN 'loop'
        WHEN current_name IN (SELECT entity FROM entities) THEN 'listed' ELSE 'unlisted' END AS status
FROM entity_aliases
LEFT JOIN resolved USING (old_name)
