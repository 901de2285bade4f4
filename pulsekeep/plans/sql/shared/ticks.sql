ticks AS (
    SELECT DISTINCT machine_name, epoch_ms(date_trunc('millisecond', machine_time)) AS ms
    FROM heartbeat_spool
    WHERE machine_name IS NOT NULL AND machine_time IS NOT NULL
)
