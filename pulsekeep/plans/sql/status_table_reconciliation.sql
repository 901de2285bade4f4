WITH {{changes}},
{{feed_changes}},
newest AS (
    SELECT machine_name, epoch_ms(ms) AS feed_time, status AS feed_status
    FROM (SELECT * FROM changes UNION ALL BY NAME SELECT * FROM feed_changes)
    QUALIFY row_number() OVER (PARTITION BY machine_name ORDER BY ms DESC, tie DESC) = 1
)
SELECT machine_name,
       date_trunc('millisecond', make_timestamp(epoch_us(last_status_change_time))) AS stored_time,
       status AS stored_status, feed_time, feed_status,
       CASE WHEN m.machine_name IS NULL THEN 'missing'
            WHEN feed_time IS NULL THEN 'orphan'
            WHEN stored_time IS NULL OR stored_time < feed_time THEN 'stale'
            WHEN stored_time > feed_time THEN 'ahead'
            WHEN stored_status IS DISTINCT FROM feed_status THEN 'conflict'
            ELSE 'equal' END AS verdict
FROM machine_status m FULL JOIN newest USING (machine_name)
