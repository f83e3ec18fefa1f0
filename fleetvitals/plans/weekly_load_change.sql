WITH dated AS (
    SELECT *, date_trunc('week', event_time AT TIME ZONE 'UTC')::DATE AS week_start
    FROM snapshot_history
), weekly AS (
    SELECT sql_instance, week_start, count(*) AS snapshots,
           avg(sql_cpu_utilization) AS mean_sql_cpu, avg(average_wait_time) AS mean_wait_time
    FROM dated
    GROUP BY ALL
)
SELECT w.*, w.mean_sql_cpu / nullif(p.mean_sql_cpu, 0) AS cpu_ratio,
       w.mean_wait_time / nullif(p.mean_wait_time, 0) AS wait_ratio,
       (SELECT avg(sql_cpu_utilization) FROM dated WHERE dated.week_start = w.week_start)
           AS fleet_mean_sql_cpu
FROM weekly w
LEFT JOIN weekly p ON p.sql_instance = w.sql_instance AND p.week_start = w.week_start - 7
