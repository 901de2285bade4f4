WITH {{failures}},
weekly AS (
    SELECT date_trunc('week', epoch_ms(ms))::DATE AS week_start, machine_name, count(*) AS n
    FROM failures
    GROUP BY ALL
)
SELECT w.week_start,
       row_number() OVER (PARTITION BY w.week_start ORDER BY w.n DESC, w.machine_name)::INTEGER
           AS place,
       w.machine_name, w.n AS failures,
       w.n / sum(w.n) OVER (PARTITION BY w.week_start) AS week_share,
       coalesce(p.n, 0) AS previous_failures
FROM weekly w
LEFT JOIN weekly p ON p.machine_name = w.machine_name AND p.week_start = w.week_start - 7
QUALIFY place <= 10
