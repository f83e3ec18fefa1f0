SELECT *, row_number() OVER (PARTITION BY sql_instance, session_name
                             ORDER BY lower(file_name) DESC, path DESC)::INT AS file_rank
FROM log_files
WHERE depth <= 2 AND starts_with(lower(file_name), lower(session_name))
