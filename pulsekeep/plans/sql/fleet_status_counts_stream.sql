WITH {{feed_changes}}
SELECT batch_id,
       count(*) FILTER (status = 'Initializing') AS initializing,
       count(*) FILTER (status = 'Healthy') AS healthy,
       count(*) FILTER (status = 'Unhealthy') AS unhealthy
FROM (
    SELECT b.batch_id, arg_max(status, (ms, tie)) AS status
    FROM (SELECT DISTINCT batch_id FROM status_log) b
    LEFT JOIN feed_changes c ON c.batch_id <= b.batch_id
    GROUP BY b.batch_id, machine_name
)
GROUP BY batch_id
