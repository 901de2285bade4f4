{{heard}},
slotted AS (
    SELECT *, floor(ms / 500)::BIGINT AS slot, dense_rank() OVER (ORDER BY slot) - 1 AS batch_no
    FROM heard
),
-- No stored row is late, not even one from before the epoch.
arrivals AS (
    SELECT 0 AS run, 1000 AS grace_ms, batch_no, machine_name, greatest(ms, 1) AS ms FROM slotted
    UNION ALL
    SELECT 0, 1000, count(DISTINCT slot), NULL, NULL FROM slotted
),
{{liveness_rules}}
