WITH stamped AS (
    SELECT * REPLACE (coalesce(event_ts, try_strptime(
        regexp_extract(event_data, 'timestamp="(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z)?', 1),
        '%Y-%m-%dT%H:%M:%S.%gZ') AT TIME ZONE 'UTC') AS event_ts)
    FROM raw_events
), log AS (
    SELECT * REPLACE (CASE WHEN event_ts BETWEEN '1900-01-01 00:00:00Z' AND '2099-12-31 00:00:00Z'
                           THEN event_ts END AS event_ts)
    FROM stamped
), feeds (feed, session_name, object_name) AS (VALUES
    ('component_results', 'system_health', 'sp_server_diagnostics_component_result'),
    ('scheduler_monitor', 'system_health', 'scheduler_monitor_system_health_ring_buffer_recorded'),
    ('wait_info', 'system_health', 'wait_info'),
    ('wait_info_external', 'system_health', 'wait_info_external'),
    ('memory_broker', 'system_health', 'memory_broker_ring_buffer_recorded'),
    ('errors', 'system_health', 'error_reported'),
    ('replica_sync_state', 'AlwaysOn_health', 'hadr_db_partner_set_sync_state'),
    ('availability_ddl', 'AlwaysOn_health', 'alwayson_ddl_executed'),
    ('availability_errors', 'AlwaysOn_health', 'error_reported')
)
SELECT feed, sql_instance, file_name, event_ts, event_data
FROM log JOIN feeds USING (session_name, object_name)
WHERE event_ts <= '2024-02-01 00:00:00Z'
  AND event_ts + to_minutes(if(feed = 'scheduler_monitor', 6, 0)) >= '2024-01-15 00:00:00Z'
