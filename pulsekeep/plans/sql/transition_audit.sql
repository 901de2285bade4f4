WITH {{changes}}
SELECT change_date, from_status, to_status, count(*) AS transitions,
       count(DISTINCT machine_name) AS machines,
       CASE to_status
           WHEN 'Initializing' THEN from_status IN ('none', 'Unhealthy')
           WHEN 'Healthy' THEN from_status = 'Initializing'
           ELSE from_status IN ('Initializing', 'Healthy')
       END AS legal
FROM (
    SELECT machine_name, epoch_ms(ms)::DATE AS change_date, status AS to_status,
           lag(status, 1, 'none') OVER (PARTITION BY machine_name ORDER BY ms, tie) AS from_status
    FROM changes
)
GROUP BY change_date, from_status, to_status
