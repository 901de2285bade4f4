WITH {{logged_heartbeats}}
SELECT machine_name, max(event_time) AS event_time FROM logged_heartbeats GROUP BY machine_name
