WITH seen AS (
    SELECT machine_name, make_timestamp(epoch_us(max(event_time))) AS last_seen,
           last_seen >= max(last_seen) OVER () - INTERVAL 30 SECOND AS live
    FROM heartbeat_history
    GROUP BY machine_name
)
SELECT machine_name, status AS stored_status, last_seen,
       CASE WHEN m.machine_name IS NULL THEN 'unlisted'
            WHEN (status IN ('Initializing', 'Healthy', 'Unhealthy')) IS NOT TRUE THEN 'bad_status'
            WHEN status <> 'Unhealthy' AND live IS NOT TRUE THEN 'silent'
            WHEN status = 'Unhealthy' AND live THEN 'revived'
            ELSE 'ok' END AS finding
FROM machine_status m FULL JOIN seen USING (machine_name)
WHERE machine_name IS NOT NULL
