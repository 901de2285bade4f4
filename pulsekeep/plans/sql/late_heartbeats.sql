WITH {{fetches}}
SELECT DISTINCT partition_id, sequence_number, batch_id, machine_name, epoch_ms(ms) AS event_time,
       greatest(newest_before_previous - 30000, 0) - ms AS late_by_ms,
       min(late_by_ms) OVER (PARTITION BY machine_name, batch_id) >= 0 AS hid_machine
FROM logged_heartbeats JOIN fetches USING (batch_id)
QUALIFY late_by_ms >= 0
