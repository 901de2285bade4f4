WITH RECURSIVE {{linked_machines}},
links AS MATERIALIZED (
    SELECT machine_a AS here, machine_b AS there FROM linked_machines
    UNION ALL
    SELECT machine_b, machine_a FROM linked_machines
),
reached AS (
    SELECT machine_name, machine_name AS here FROM failures
    UNION
    SELECT machine_name, there FROM reached JOIN links USING (here)
)
SELECT machine_name, min(here) AS group_name, count(*) OVER (PARTITION BY group_name) AS group_size
FROM reached
GROUP BY machine_name
