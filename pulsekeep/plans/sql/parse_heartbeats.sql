WITH {{logged_heartbeats}}
SELECT partition_id, sequence_number, event_time, machine_name, machine_time FROM logged_heartbeats
