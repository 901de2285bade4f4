WITH {{logged_heartbeats}}
SELECT machine_name, machine_time, batch_id, event_time
FROM logged_heartbeats
WHERE machine_name IS NOT NULL AND machine_time IS NOT NULL
QUALIFY 1 =
    row_number() OVER (PARTITION BY machine_name, machine_time ORDER BY batch_id, event_time)
