WITH versions AS (
    SELECT DISTINCT *, false AS withdrawn FROM lab_reports
    UNION ALL BY NAME
    SELECT DISTINCT * FROM lab_revisions
)
SELECT submission_id, (row_number() OVER in_order)::INTEGER AS version_no, revision_id, withdrawn,
    received_at AS known_from,
    min(received_at) OVER (in_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS known_until,
    coalesce(known_until > known_from, true) AS was_current,
    entity, reported_at, tests, positives, percent_positive, updated_at, note
FROM versions
WINDOW in_order AS (PARTITION BY submission_id ORDER BY revision_id NULLS FIRST)
