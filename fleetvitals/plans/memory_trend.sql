WITH points AS (
    SELECT sql_instance, event_time, available_physical_memory AS free,
           (epoch_us(event_time) - max(epoch_us(event_time)) OVER (PARTITION BY sql_instance))
               / 86400e6 AS days
    FROM snapshot_history
    WHERE available_physical_memory IS NOT NULL
)
SELECT sql_instance, count(*) AS samples, max(event_time) AS last_time,
       regr_slope(free, days) AS slope_per_day, regr_intercept(free, days) AS fitted_now,
       fitted_now + 30 * slope_per_day AS fitted_in_30_days,
       if(min(free) < max(free), regr_r2(free, days), NULL) AS r_squared
FROM points
GROUP BY sql_instance
HAVING count(*) >= 12 AND min(days) <= -1
