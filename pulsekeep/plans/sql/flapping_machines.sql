WITH {{failures}},
loads AS (
    SELECT *, count(*) OVER (PARTITION BY machine_name ORDER BY ms RANGE 599999 PRECEDING) AS n
    FROM failures
)
SELECT machine_name, epoch_ms(min(ms)) AS period_start, epoch_ms(max(ms)) AS period_end,
       count(*) AS failures, max(n) AS peak_load
FROM (
    SELECT *, count(*) FILTER (n < 5) OVER (PARTITION BY machine_name ORDER BY ms) AS calm
    FROM loads
)
WHERE n >= 5
GROUP BY machine_name, calm
