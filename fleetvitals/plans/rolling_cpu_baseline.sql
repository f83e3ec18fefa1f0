WITH baselines AS (
    SELECT sql_instance, event_time, sql_cpu_utilization, count(*) OVER earlier AS baseline_rows,
           avg(sql_cpu_utilization) OVER earlier AS mean,
           stddev_samp(sql_cpu_utilization) OVER earlier AS deviation,
           min(sql_cpu_utilization) OVER earlier < max(sql_cpu_utilization) OVER earlier AS varies
    FROM snapshot_history
    WHERE sql_cpu_utilization IS NOT NULL
    WINDOW earlier AS (PARTITION BY sql_instance ORDER BY epoch_us(event_time)
                       RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
)
SELECT sql_instance, event_time, sql_cpu_utilization, baseline_rows,
       if(baseline_rows >= 6, mean, NULL) AS baseline_mean,
       if(baseline_rows >= 6, if(varies, deviation, 0), NULL) AS baseline_stddev,
       (sql_cpu_utilization - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM baselines
