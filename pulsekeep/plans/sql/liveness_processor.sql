WITH {{streamed_log}}
SELECT * EXCLUDE (run),
       concat('{', '"machine_name":' || to_json(machine_name) || ',',
              '"last_status_change_time":"',
              strftime(last_status_change_time, '%Y-%m-%dT%H:%M:%S.%gZ'),
              '","status":"', status, '"}') AS body
FROM published
