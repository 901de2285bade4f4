WITH {{changes}},
spans AS (
    SELECT *, coalesce(
        lead(ms) OVER (PARTITION BY machine_name ORDER BY ms, tie), max(ms) OVER ()
    ) AS end_ms
    FROM changes
),
pieces AS (
    SELECT *, least(end_ms, midnight + 86400000) - greatest(ms, midnight) AS length_ms
    FROM (
        SELECT *,
               unnest(range(floor(ms / 86400000)::BIGINT * 86400000, end_ms, 86400000)) AS midnight
        FROM spans
    )
)
SELECT machine_name, epoch_ms(midnight)::DATE AS status_date,
       sum(if(status = 'Healthy', length_ms, 0))::BIGINT AS healthy_ms,
       sum(if(status = 'Initializing', length_ms, 0))::BIGINT AS initializing_ms,
       sum(if(status = 'Unhealthy', length_ms, 0))::BIGINT AS unhealthy_ms,
       healthy_ms / sum(length_ms) AS availability
FROM pieces
GROUP BY machine_name, midnight
HAVING sum(length_ms) > 0
