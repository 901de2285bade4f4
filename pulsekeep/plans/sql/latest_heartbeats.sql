SELECT machine_name, make_timestamp(epoch_us(max(event_time))) AS event_time
FROM heartbeat_history
GROUP BY machine_name
