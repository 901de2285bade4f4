changes AS (
    SELECT DISTINCT machine_name,
           epoch_ms(date_trunc('millisecond', last_status_change_time)) AS ms,
           status,
           list_position(['Unhealthy', 'Initializing', 'Healthy'], status) AS tie
    FROM status_history
    WHERE machine_name IS NOT NULL AND ms IS NOT NULL AND tie IS NOT NULL
)
