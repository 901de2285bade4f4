{{heard}},
beats AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY machine_name ORDER BY ms) AS gap
    FROM (SELECT DISTINCT * FROM heard WHERE machine_name IS NOT NULL)
)
