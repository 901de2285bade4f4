WITH RECURSIVE {{failures}},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY machine_name ORDER BY ms) AS number,
           count(*) OVER (
               PARTITION BY machine_name ORDER BY ms RANGE BETWEEN 1 FOLLOWING AND 3599999 FOLLOWING
           ) AS silenced
    FROM failures
),
notified AS (
    SELECT * FROM numbered WHERE number = 1
    UNION ALL
    SELECT f.* FROM notified n
    JOIN numbered f ON f.machine_name = n.machine_name AND f.number = n.number + n.silenced + 1
)
SELECT machine_name, epoch_ms(ms) AS notified_at, silenced FROM notified
