WITH {{heard}},
settings AS (
    SELECT row_number() OVER (ORDER BY slot_ms, grace_ms) AS run, *
    FROM (
        SELECT slot_ms, unnest([1000, 2000, 5000, 30000]) AS grace_ms
        FROM unnest([500, 1000, 5000]) AS slots(slot_ms)
    )
),
arrivals AS (
    SELECT run, grace_ms, machine_name, greatest(h.ms, 1) AS ms,
           dense_rank() OVER (PARTITION BY run ORDER BY floor(h.ms / slot_ms)) - 1 AS batch_no
    FROM (SELECT *, unnest((SELECT list(run) FROM settings)) AS run FROM heard) h
    JOIN settings USING (run)
),
{{liveness_rules}}
SELECT slot_ms, grace_ms,
       count(*) FILTER (status = 'Initializing') AS initializing,
       count(*) FILTER (status = 'Healthy') AS healthy,
       count(*) FILTER (status = 'Unhealthy') AS unhealthy,
       count(DISTINCT [machine_name]) FILTER (status = 'Unhealthy') AS machines_failed
FROM settings LEFT JOIN published USING (run)
GROUP BY slot_ms, grace_ms
