WITH {{streamed_log}},
newest_changes AS (
    SELECT machine_name, arg_max(status, batch_no) AS status,
           max(batch_id) FILTER (status = 'Initializing') AS since_batch_id
    FROM published JOIN fetches ON batch_no = fetch_no
    GROUP BY machine_name
)
SELECT c.machine_name, status, since_batch_id, batch_id AS last_batch_id,
       epoch_ms(watermark + 1000) AS deadline
FROM newest_changes c
JOIN presence p ON p.machine_name IS NOT DISTINCT FROM c.machine_name AND next_batch IS NULL
JOIN fetches ON batch_no = fetch_no
WHERE status <> 'Unhealthy'
