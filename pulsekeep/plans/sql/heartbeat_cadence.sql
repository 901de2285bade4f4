WITH {{beats}}
SELECT machine_name, count(gap) AS gaps, avg(gap) AS mean_gap_ms, stddev_pop(gap) AS stddev_gap_ms,
       list(gap ORDER BY gap NULLS LAST)[(gaps + 1) // 2] AS p50_gap_ms,
       list(gap ORDER BY gap NULLS LAST)[(99 * gaps + 99) // 100] AS p99_gap_ms,
       max(gap) AS max_gap_ms, count(*) FILTER (gap > 1000) AS over_grace
FROM beats
GROUP BY machine_name
