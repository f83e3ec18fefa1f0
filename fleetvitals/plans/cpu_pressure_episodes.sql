WITH marked AS (
    SELECT *, (lag(sql_cpu_utilization) OVER series >= 80
               AND lag(event_time) OVER series >= event_time - INTERVAL 10 MINUTES) IS NOT TRUE
              AS starts
    FROM snapshot_history
    WINDOW series AS (PARTITION BY sql_instance ORDER BY event_time)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY sql_instance ORDER BY event_time) AS episode
    FROM marked
    WHERE sql_cpu_utilization >= 80
)
SELECT sql_instance, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS snapshots, avg(sql_cpu_utilization) AS mean_sql_cpu,
       max(sql_cpu_utilization) AS peak_sql_cpu, max(pending_tasks) AS peak_pending_tasks
FROM numbered
GROUP BY sql_instance, episode
HAVING count(*) >= 3
