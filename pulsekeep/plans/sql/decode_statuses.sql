WITH {{logged_statuses}}
SELECT partition_id, sequence_number, machine_name, last_status_change_time, status, corrupt
FROM logged_statuses
