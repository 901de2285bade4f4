WITH {{fetches}},
-- A stored status is what one or two heartbeats just before the first batch would have left.
arrivals AS (
    SELECT 0 AS run, 1000 AS grace_ms, fetch_no AS batch_no, machine_name, ms
    FROM logged_heartbeats JOIN fetches USING (batch_id)
    UNION ALL
    SELECT 0, 1000, count(*), NULL, NULL FROM fetches
    UNION ALL
    SELECT 0, 1000, -1, machine_name, 1 FROM machine_status
    WHERE status IN ('Initializing', 'Healthy')
    UNION ALL
    SELECT 0, 1000, -2, machine_name, 1 FROM machine_status WHERE status = 'Healthy'
),
{{liveness_rules}}
SELECT * EXCLUDE (run) FROM published WHERE batch_no >= 0
