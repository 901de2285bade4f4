WITH {{feed_changes}},
newest AS (
    SELECT machine_name, epoch_ms(ms) AS time, status FROM feed_changes
    QUALIFY row_number() OVER (PARTITION BY machine_name ORDER BY ms DESC, tie DESC) = 1
),
stored_rows AS (
    SELECT machine_name, make_timestamp(epoch_us(last_status_change_time)) AS time, status
    FROM machine_status
)
SELECT machine_name,
       if(n.time IS NULL OR s.time > n.time, s.time, n.time) AS last_status_change_time,
       if(n.time IS NULL OR s.time > n.time, s.status, n.status) AS status,
       CASE WHEN s.machine_name IS NULL THEN 'inserted'
            WHEN n.time IS NULL OR s.time > n.time THEN 'unchanged'
            WHEN s.time = n.time AND s.status = n.status THEN 'unchanged'
            ELSE 'updated' END AS action
FROM stored_rows s FULL JOIN newest n USING (machine_name)
