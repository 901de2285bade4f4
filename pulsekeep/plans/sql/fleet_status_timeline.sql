WITH {{changes}},
spans AS (
    SELECT status, ceil(ms / 3600000)::BIGINT AS from_hour,
           coalesce(
               lead(from_hour) OVER (PARTITION BY machine_name ORDER BY ms, tie),
               max(from_hour) OVER () + 1
           ) AS to_hour
    FROM changes
)
SELECT epoch_ms(hour * 3600000) AS at_time,
       count(*) FILTER (status = 'Initializing') AS initializing,
       count(*) FILTER (status = 'Healthy') AS healthy,
       count(*) FILTER (status = 'Unhealthy') AS unhealthy
FROM (SELECT status, unnest(range(from_hour, to_hour)) AS hour FROM spans)
GROUP BY hour
