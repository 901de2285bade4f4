{{logged_statuses}},
feed_changes AS (
    SELECT machine_name, epoch_ms(last_status_change_time) AS ms, status,
           list_position(['Unhealthy', 'Initializing', 'Healthy'], status) AS tie,
           min(batch_id) AS batch_id
    FROM logged_statuses
    WHERE machine_name IS NOT NULL AND ms IS NOT NULL AND tie IS NOT NULL
    GROUP BY ALL
)
