{{failures}},
failure_seconds AS (
    SELECT *, count(*) OVER (PARTITION BY machine_name) AS seconds
    FROM (SELECT DISTINCT machine_name, floor(ms / 1000) AS second FROM failures)
),
linked_machines AS (
    SELECT a.machine_name AS machine_a, b.machine_name AS machine_b, count(*) AS shared_seconds,
           count(*) / (a.seconds + b.seconds - count(*)) AS overlap
    FROM failure_seconds a
    JOIN failure_seconds b ON a.second = b.second AND a.machine_name < b.machine_name
    GROUP BY a.machine_name, b.machine_name, a.seconds, b.seconds
    HAVING count(*) >= 3 AND 10 * count(*) >= a.seconds + b.seconds - count(*)
)
