SELECT machine_name, time AS machine_time,
       json_object(
           'machine_name', machine_name,
           'machine_time', rtrim(rtrim(strftime(time, '%Y-%m-%dT%H:%M:%S.%f'), '0'), '.') || 'Z'
       )::VARCHAR AS body
FROM (SELECT machine_name, make_timestamp(epoch_us(machine_time)) AS time FROM heartbeat_spool)
WHERE machine_name IS NOT NULL AND time IS NOT NULL
