{{changes}},
-- Alternating spells of being Unhealthy (outages) and Healthy (uptime).
spells AS (
    SELECT machine_name, status, ms AS start_ms,
           lead(ms) OVER (PARTITION BY machine_name ORDER BY ms, tie) AS end_ms,
           coalesce(end_ms, (SELECT max(ms) FROM changes)) - ms AS length_ms
    FROM (
        SELECT * FROM changes
        WHERE status <> 'Initializing'
        QUALIFY status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY machine_name ORDER BY ms, tie)
    )
)
