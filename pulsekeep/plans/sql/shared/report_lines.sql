-- Needs `placed`: logged statuses with their head.
report_lines AS (
    SELECT partition_id, sequence_number, machine_name, last_status_change_time, status, corrupt,
           CASE status
               WHEN 'Initializing' THEN 'yellow'
               WHEN 'Healthy' THEN 'green'
               WHEN 'Unhealthy' THEN 'red'
           END AS color,
           head,
           head - sequence_number AS lag,
           concat('[', sequence_number, '/', head, '] Machine ', machine_name, ' is ', status,
                  ' at ', strftime(last_status_change_time, '%Y-%m-%dT%H:%M:%S.%gZ')) AS line
    FROM placed
)
