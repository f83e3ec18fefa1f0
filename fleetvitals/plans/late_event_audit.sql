WITH stamped AS (
    SELECT * REPLACE (coalesce(event_ts, try_strptime(
        regexp_extract(event_data, 'timestamp="(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z)?', 1),
        '%Y-%m-%dT%H:%M:%S.%gZ') AT TIME ZONE 'UTC') AS event_ts)
    FROM raw_events
), log AS (
    SELECT * REPLACE (CASE WHEN event_ts BETWEEN '1900-01-01 00:00:00Z' AND '2099-12-31 00:00:00Z'
                           THEN event_ts END AS event_ts)
    FROM stamped
), arrivals AS (
    SELECT sql_instance, event_ts, count(*) AS copies,
           (epoch_us(min(exported_at)) - epoch_us(event_ts)) / 1e6 AS lag
    FROM log
    WHERE event_ts IS NOT NULL
    GROUP BY sql_instance, session_name, object_name, event_ts, event_data
)
SELECT sql_instance, (event_ts AT TIME ZONE 'UTC')::DATE AS event_date,
       sum(copies)::BIGINT AS raw_rows, count(*) AS events,
       count(*) FILTER (lag > 3600) AS late_events, max(lag) AS max_lag_seconds
FROM arrivals
GROUP BY ALL
