WITH {{fetches}}
SELECT batch_id, count(*) AS input_rows, epoch_ms(newest) AS newest_time,
       epoch_ms(greatest(newest_before - 30000, 0)) AS watermark,
       count(*) FILTER (ms <= greatest(newest_before_previous - 30000, 0)) AS late_rows
FROM logged_heartbeats JOIN fetches USING (batch_id)
GROUP BY batch_id, newest, newest_before
