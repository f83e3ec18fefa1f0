WITH steps AS (
    SELECT sql_instance, counter, event_time, reading,
           lag(reading) OVER (PARTITION BY sql_instance, counter ORDER BY event_time) AS earlier
    FROM snapshot_history UNPIVOT (reading FOR counter IN (
        total_long_ios, io_latch_timeouts, bad_pages_detected, bad_pages_fixed,
        out_of_memory_exceptions, page_faults))
)
SELECT sql_instance, counter, (event_time AT TIME ZONE 'UTC')::DATE AS event_date,
       count(*) AS steps, count(*) FILTER (reading < earlier) AS resets,
       sum(if(reading < earlier, reading, reading - earlier))::BIGINT AS increase
FROM steps
WHERE earlier IS NOT NULL
GROUP BY ALL
