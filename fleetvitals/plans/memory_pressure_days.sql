WITH marked AS (
    SELECT *, system_physical_memory_low > 0 OR process_physical_memory_low > 0
              OR process_virtual_memory_low > 0 OR process_out_of_memory_period > 0 AS pressed
    FROM snapshot_history
)
SELECT sql_instance, (event_time AT TIME ZONE 'UTC')::DATE AS event_date, count(*) AS snapshots,
       count(*) FILTER (pressed) AS pressure_snapshots,
       min(event_time) FILTER (pressed) AS first_pressure,
       min(available_physical_memory) AS min_available_memory,
       first(event_time ORDER BY available_physical_memory, event_time)
           FILTER (available_physical_memory IS NOT NULL) AS tightest_time
FROM marked
GROUP BY ALL
HAVING bool_or(pressed)
