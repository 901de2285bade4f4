WITH {{fetches}}
SELECT machine_name, epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 30000) AS window_end,
       count(*) AS heartbeats
FROM (
    SELECT *, (floor(ms / 10000)::BIGINT - unnest([0, 1, 2])) * 10000 AS start_ms
    FROM logged_heartbeats JOIN fetches USING (batch_id)
)
WHERE start_ms + 30000 > greatest(newest_before_previous - 30000, 0)
GROUP BY machine_name, start_ms
