WITH versions AS (
    SELECT *, false AS withdrawn FROM lab_reports UNION ALL BY NAME SELECT * FROM lab_revisions
)
SELECT submission_id, revision_id, entity, reported_at, tests, positives, percent_positive, updated_at, note
FROM versions
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY revision_id DESC NULLS LAST) = 1 AND NOT withdrawn
