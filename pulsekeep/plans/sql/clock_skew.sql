WITH {{readings}}
SELECT machine_name, count(*) AS readings, min(skew) AS min_skew_ms,
       list(skew ORDER BY skew)[(count(*) + 1) // 2] AS median_skew_ms, max(skew) AS max_skew_ms
FROM readings
GROUP BY machine_name
