WITH {{spells}},
counted AS (
    SELECT *, count(*) FILTER (status = 'Initializing')
        OVER (PARTITION BY machine_name ORDER BY ms, tie) AS starts,
        count(*) FILTER (status = 'Initializing') OVER (PARTITION BY machine_name) AS all_starts
    FROM changes
)
SELECT o.machine_name, epoch_ms(start_ms) AS outage_start, epoch_ms(end_ms) AS outage_end,
       end_ms - start_ms AS duration_ms,
       coalesce(b.starts, a.all_starts) - a.starts AS start_attempts
FROM spells o
JOIN counted a ON (a.machine_name, a.ms, a.status) = (o.machine_name, start_ms, 'Unhealthy')
LEFT JOIN counted b ON b.machine_name = o.machine_name AND b.ms = end_ms AND b.status = 'Healthy'
WHERE o.status = 'Unhealthy'
