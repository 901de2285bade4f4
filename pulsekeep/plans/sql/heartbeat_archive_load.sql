WITH {{logged_heartbeats}},
archived AS (
    SELECT make_timestamp(epoch_us(event_time)) AS event_time, machine_name FROM heartbeat_history
),
added AS (
    SELECT event_time, machine_name FROM logged_heartbeats WHERE machine_name IS NOT NULL
    EXCEPT
    SELECT * FROM archived
)
SELECT event_time::DATE AS event_date, machine_name, count(*) AS stored_rows,
       count(*) FILTER (is_new) AS added_rows,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM (SELECT *, false AS is_new FROM archived UNION ALL SELECT *, true FROM added)
GROUP BY event_date, machine_name
