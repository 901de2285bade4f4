{{logged_heartbeats}},
readings AS (
    SELECT *, machine_ms - enqueued_ms AS skew
    FROM (
        SELECT machine_name, epoch_ms(date_trunc('millisecond', machine_instant)) AS machine_ms,
               min(ms) AS enqueued_ms
        FROM logged_heartbeats
        WHERE machine_name IS NOT NULL AND machine_instant IS NOT NULL
        GROUP BY ALL
    )
)
