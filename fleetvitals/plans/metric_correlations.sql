WITH readings AS (
    SELECT sql_instance, event_time, metric, reading
    FROM snapshot_history UNPIVOT INCLUDE NULLS (reading FOR metric IN (
        average_wait_time_delta, blocking_tasks_list, interval_long_ios, pending_tasks,
        sql_cpu_utilization))
), paired AS (
    SELECT sql_instance, a.metric AS metric_a, b.metric AS metric_b, a.reading AS x, b.reading AS y,
           x IS NOT NULL AND y IS NOT NULL AS whole
    FROM readings a JOIN readings b USING (sql_instance, event_time)
    WHERE a.metric < b.metric
)
SELECT sql_instance, metric_a, metric_b, count(*) FILTER (whole) AS pairs,
       CASE WHEN pairs >= 3 AND count(DISTINCT x) FILTER (whole) > 1
                            AND count(DISTINCT y) FILTER (whole) > 1
            THEN corr(x, y) END AS correlation
FROM paired
GROUP BY sql_instance, metric_a, metric_b
