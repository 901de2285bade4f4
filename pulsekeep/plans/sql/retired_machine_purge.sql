WITH {{logged_statuses}},
signs AS (
    SELECT machine_name, epoch_us(last_status_change_time) AS us, 'status' AS source
    FROM machine_status
    UNION ALL SELECT machine_name, epoch_us(last_status_change_time), 'history' FROM status_history
    UNION ALL SELECT machine_name, epoch_us(last_status_change_time), NULL FROM logged_statuses
    UNION ALL SELECT machine_name, epoch_us(event_time), NULL FROM heartbeat_history
),
machines AS (
    SELECT machine_name, date_trunc('millisecond', make_timestamp(max(us))) AS last_sign,
           count(*) FILTER (source = 'status') AS statuses,
           count(*) FILTER (source = 'history') AS changes
    FROM signs
    WHERE machine_name IS NOT NULL
    GROUP BY machine_name
    HAVING count(source) > 0
),
judged AS (
    SELECT *, ((
        SELECT epoch_ms(date_trunc('millisecond', max(event_time))) FROM heartbeat_history
    ) - epoch_ms(last_sign) > 7 * 86400000) IS TRUE AS retired
    FROM machines
)
SELECT machine_name, last_sign, retired,
       if(retired, 0, statuses) AS status_rows,
       if(retired, 0, changes) AS history_rows,
       if(retired, statuses + changes, 0) AS archived_rows
FROM judged
