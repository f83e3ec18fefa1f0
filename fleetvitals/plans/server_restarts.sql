WITH steps AS (
    SELECT sql_instance, lag(event_time) OVER in_time AS last_seen, event_time AS seen_again,
           len(list_filter([
               total_long_ios < lag(total_long_ios) OVER in_time,
               io_latch_timeouts < lag(io_latch_timeouts) OVER in_time,
               bad_pages_detected < lag(bad_pages_detected) OVER in_time,
               bad_pages_fixed < lag(bad_pages_fixed) OVER in_time,
               out_of_memory_exceptions < lag(out_of_memory_exceptions) OVER in_time,
               page_faults < lag(page_faults) OVER in_time
           ], lambda fell: fell))::INTEGER AS counters_reset
    FROM snapshot_history
    WINDOW in_time AS (PARTITION BY sql_instance ORDER BY event_time)
)
SELECT * FROM steps WHERE counters_reset >= 2
