WITH stamped AS (
    SELECT * REPLACE (coalesce(event_ts, try_strptime(
        regexp_extract(event_data, 'timestamp="(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z)?', 1),
        '%Y-%m-%dT%H:%M:%S.%gZ') AT TIME ZONE 'UTC') AS event_ts)
    FROM raw_events
), log AS (
    SELECT * REPLACE (CASE WHEN event_ts BETWEEN '1900-01-01 00:00:00Z' AND '2099-12-31 00:00:00Z'
                           THEN event_ts END AS event_ts)
    FROM stamped
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sql_instance, session_name
                                 ORDER BY lower(file_name) DESC, path DESC)::INT AS file_rank
    FROM log_files
    WHERE depth <= 2 AND starts_with(lower(file_name), lower(session_name))
), mentions AS (
    SELECT sql_instance, session_name, file_name, file_rank FROM ranked
    UNION ALL BY NAME
    SELECT sql_instance, session_name, file_name, event_ts, exported_at FROM log
)
SELECT sql_instance, session_name, file_name, min(file_rank) AS file_rank,
       count(exported_at) AS event_rows, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       CASE WHEN count(file_rank) = 0 THEN 'not_listed'
            WHEN count(exported_at) = 0 THEN 'not_exported'
            ELSE 'exported' END AS status
FROM mentions
GROUP BY sql_instance, session_name, file_name
