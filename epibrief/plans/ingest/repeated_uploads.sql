SELECT file_id, file_name, received_at,
    first_value(file_id) OVER (PARTITION BY body ORDER BY received_at, file_id) AS first_file_id
FROM lab_files
WHERE body IS NOT NULL
QUALIFY file_id <> first_file_id
