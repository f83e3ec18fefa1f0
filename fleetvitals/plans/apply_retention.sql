SELECT sql_instance, (event_time AT TIME ZONE 'UTC')::DATE AS event_date, count(*) AS rows_before,
       count(*) FILTER (event_time >= '2024-01-11 12:00:00Z') AS rows_after,
       min(event_time) FILTER (event_time >= '2024-01-11 12:00:00Z') AS oldest_kept
FROM snapshot_history
GROUP BY ALL
