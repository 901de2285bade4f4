WITH {{streamed_log}}
SELECT machine_name, status, last_status_change_time,
       CASE status WHEN 'Initializing' THEN 'yellow' WHEN 'Healthy' THEN 'green' ELSE 'red' END
           AS color,
       count(*) OVER (PARTITION BY machine_name) AS changes
FROM published
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY machine_name)
