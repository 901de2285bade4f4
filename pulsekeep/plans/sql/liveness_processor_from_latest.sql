WITH {{logged_heartbeats}},
recent AS (
    SELECT * FROM logged_heartbeats
    WHERE event_time >= (SELECT min(event_time) FROM logged_heartbeats) + INTERVAL 60 SECOND
),
arrivals AS (
    SELECT 0 AS run, 1000 AS grace_ms, dense_rank() OVER (ORDER BY batch_id) - 1 AS batch_no,
           machine_name, ms
    FROM recent
    UNION ALL
    SELECT 0, 1000, count(DISTINCT batch_id), NULL, NULL FROM recent
),
{{liveness_rules}}
SELECT * EXCLUDE (run) FROM published
