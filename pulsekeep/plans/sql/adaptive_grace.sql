WITH {{beats}},
gaps AS (SELECT *, 2 * ms <= (SELECT min(ms) + max(ms) FROM beats) AS trains FROM beats),
learned AS (
    SELECT machine_name, count(gap) FILTER (trains) AS n,
           (list(gap ORDER BY gap NULLS LAST) FILTER (trains))[(99 * n + 99) // 100] AS p99,
           if(n < 100, 1000, greatest(p99, 1000)) AS grace_ms
    FROM gaps
    GROUP BY machine_name
)
SELECT machine_name, n AS train_gaps, count(gap) FILTER (NOT trains) AS test_gaps, grace_ms,
       count(*) FILTER (NOT trains AND gap > 1000) AS fixed_alarms,
       count(*) FILTER (NOT trains AND gap > grace_ms) AS learned_alarms
FROM gaps JOIN learned USING (machine_name)
GROUP BY machine_name, n, grace_ms
