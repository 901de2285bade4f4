WITH {{readings}},
points AS (
    SELECT machine_name, min(skew) OVER machine AS base,
           enqueued_ms - min(enqueued_ms) OVER machine AS x, skew - base AS y
    FROM readings
    WINDOW machine AS (PARTITION BY machine_name)
),
lines AS (
    SELECT machine_name, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points
    GROUP BY machine_name
    HAVING count(*) >= 10 AND max(x) > 0
)
SELECT machine_name, count(*) AS readings, base + intercept AS offset_ms, slope * 1e6 AS drift_ppm,
       sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse_ms
FROM points JOIN lines USING (machine_name)
GROUP BY machine_name, base, slope, intercept
