WITH {{spells}},
observed AS (
    SELECT machine_name, (SELECT max(ms) FROM changes) - min(ms) AS observed_ms
    FROM changes
    GROUP BY machine_name
)
SELECT machine_name, count(length_ms) AS outages,
       coalesce(sum(length_ms), 0)::BIGINT AS downtime_ms,
       observed_ms - downtime_ms AS uptime_ms,
       uptime_ms / nullif(outages, 0) AS mtbf_ms,
       avg(end_ms - start_ms) AS mttr_ms
FROM observed LEFT JOIN (SELECT * FROM spells WHERE status = 'Unhealthy') USING (machine_name)
GROUP BY machine_name, observed_ms
