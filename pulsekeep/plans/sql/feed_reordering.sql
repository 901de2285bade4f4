WITH {{logged_statuses}}
SELECT partition_id, sequence_number, machine_name, last_status_change_time,
       epoch_ms(max(last_status_change_time) OVER earlier) - epoch_ms(last_status_change_time)
           AS behind_ms
FROM (SELECT DISTINCT * FROM logged_statuses WHERE machine_name IS NOT NULL)
WINDOW earlier AS (
    PARTITION BY machine_name ORDER BY epoch_us(enqueued_time)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY behind_ms > 0
