WITH spans AS (
    SELECT sql_instance, event_time AS gap_start,
           lead(event_time) OVER (PARTITION BY sql_instance ORDER BY event_time) AS next_time,
           coalesce(next_time, max(event_time) OVER ()) AS gap_end
    FROM snapshot_history
)
SELECT sql_instance, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS gap_minutes,
       next_time IS NULL AS still_open
FROM spans
WHERE gap_end > gap_start + INTERVAL 10 MINUTES
