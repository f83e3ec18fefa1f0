SELECT sql_instance, hour(event_time AT TIME ZONE 'UTC')::TINYINT AS event_hour,
       count(*) AS snapshots, avg(sql_cpu_utilization) AS mean_sql_cpu,
       median(sql_cpu_utilization) AS median_sql_cpu, max(sql_cpu_utilization) AS max_sql_cpu,
       avg(os_cpu_utilization) AS mean_os_cpu,
       avg((workers_created - workers_idle) / max_workers) FILTER (max_workers > 0)
           AS mean_worker_share,
       count(*) FILTER (blocking_tasks_list > 0) AS blocked_snapshots
FROM snapshot_history
GROUP BY 1, 2
