SELECT ['instance_day', 'instance', 'day', 'fleet'][grouping(sql_instance, event_date) + 1] AS level,
       sql_instance, event_date, count(*) AS snapshots, avg(sql_cpu_utilization) AS mean_sql_cpu,
       max(sql_cpu_utilization) AS max_sql_cpu, max(pending_tasks) AS max_pending_tasks,
       max(max_wait_time) AS max_wait_time, min(available_physical_memory) AS min_available_memory,
       sum(interval_long_ios)::BIGINT AS long_ios, sum(blocking_tasks_list)::BIGINT AS blocked_tasks
FROM (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS event_date FROM snapshot_history)
GROUP BY CUBE (sql_instance, event_date)
HAVING count(*) > 0
