WITH stamped AS (
    SELECT * REPLACE (coalesce(event_ts, try_strptime(
        regexp_extract(event_data, 'timestamp="(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z)?', 1),
        '%Y-%m-%dT%H:%M:%S.%gZ') AT TIME ZONE 'UTC') AS event_ts)
    FROM raw_events
), log AS (
    SELECT * REPLACE (CASE WHEN event_ts BETWEEN '1900-01-01 00:00:00Z' AND '2099-12-31 00:00:00Z'
                           THEN event_ts END AS event_ts)
    FROM stamped
)
SELECT sql_instance, session_name, file_name, object_name, event_ts, event_data, exported_at,
       date_trunc('minute', event_ts + INTERVAL 30001 MILLISECONDS) AS event_time,
       (event_ts AT TIME ZONE 'UTC')::DATE AS event_date,
       count(*) OVER repeats AS copies
FROM log
WHERE event_ts IS NOT NULL AND event_data <> ''
WINDOW repeats AS (PARTITION BY sql_instance, session_name, object_name, event_ts, event_data)
QUALIFY row_number() OVER (repeats ORDER BY exported_at, file_name) = 1
