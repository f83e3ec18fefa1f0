SELECT sql_instance, metric,
       row_number() OVER (PARTITION BY sql_instance, metric
                          ORDER BY metric_value DESC, event_time)::INT AS worst_rank,
       event_time, metric_value
FROM snapshot_history UNPIVOT (metric_value FOR metric IN (
    sql_cpu_utilization, pending_tasks, blocking_tasks_list, long_pending_requests_total_duration,
    max_wait_time_delta, intensive_queries_total_cpu_ms))
WHERE metric_value > 0
QUALIFY worst_rank <= 3
