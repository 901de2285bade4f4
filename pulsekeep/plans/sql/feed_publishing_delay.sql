WITH {{logged_statuses}}
SELECT epoch_ms(ms)::DATE AS feed_date, count(*) AS changes,
       list(delay ORDER BY delay)[(changes + 1) // 2] AS p50_delay_ms,
       list(delay ORDER BY delay)[(99 * changes + 99) // 100] AS p99_delay_ms,
       max(delay) AS max_delay_ms
FROM (
    SELECT epoch_ms(date_trunc('millisecond', min(enqueued_time))) AS ms,
           ms - epoch_ms(last_status_change_time) AS delay
    FROM logged_statuses
    WHERE machine_name IS NOT NULL AND last_status_change_time IS NOT NULL
      AND status IN ('Initializing', 'Healthy', 'Unhealthy')
    GROUP BY machine_name, last_status_change_time, status
)
GROUP BY feed_date
