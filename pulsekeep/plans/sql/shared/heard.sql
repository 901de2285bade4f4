heard AS (
    SELECT machine_name, epoch_ms(date_trunc('millisecond', event_time)) AS ms
    FROM heartbeat_history
)
