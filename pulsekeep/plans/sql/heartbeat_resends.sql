WITH {{logged_heartbeats}}
SELECT machine_name, count(DISTINCT machine_time) AS heartbeats,
       count(DISTINCT (partition_id, sequence_number)) - heartbeats AS resends,
       max(ms - first_ms) AS max_spread_ms
FROM (
    SELECT *, min(ms) OVER (PARTITION BY machine_name, machine_time) AS first_ms
    FROM logged_heartbeats
    WHERE machine_name IS NOT NULL AND machine_time IS NOT NULL
)
GROUP BY machine_name
