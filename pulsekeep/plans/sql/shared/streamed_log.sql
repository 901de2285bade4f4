{{fetches}},
arrivals AS (
    SELECT 0 AS run, 1000 AS grace_ms, fetch_no AS batch_no, machine_name, ms
    FROM logged_heartbeats JOIN fetches USING (batch_id)
    UNION ALL
    SELECT 0, 1000, count(*), NULL, NULL FROM fetches
),
{{liveness_rules}}
