WITH {{logged_statuses}}
SELECT machine_name, status, last_status_change_time, partition_id, sequence_number
FROM logged_statuses
WHERE NOT corrupt AND status IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY machine_name ORDER BY enqueued_time DESC, partition_id DESC, sequence_number DESC
)
