SELECT machine_name,
       concat('{"machine_name":', to_json(machine_name),
              ',"last_status_change_time":' || strftime(time, '"%Y-%m-%dT%H:%M:%S.%gZ"'),
              ',"status":' || to_json(status), '}') AS body
FROM (SELECT *, make_timestamp(epoch_us(last_status_change_time)) AS time FROM machine_status)
