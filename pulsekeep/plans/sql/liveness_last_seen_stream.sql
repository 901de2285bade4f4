WITH {{streamed_log}},
seen AS (
    SELECT machine_name, batch_no, next_batch, watermark,
           max(newest) OVER (PARTITION BY machine_name ORDER BY batch_no) AS seen_ms
    FROM presence
),
armed AS (
    SELECT *, (
        SELECT min(x.batch_no) FROM clock x
        WHERE x.watermark > greatest(s.seen_ms + 1000, s.watermark)
          AND (x.batch_no < s.next_batch) IS NOT FALSE
    ) AS expiry
    FROM seen s
),
lives AS (
    SELECT *,
           lag(expiry IS NOT NULL, 1, true) OVER life AS is_first,
           lag(expiry IS NOT NULL, 2, true) OVER life AS is_second
    FROM armed
    WINDOW life AS (PARTITION BY machine_name ORDER BY batch_no)
)
SELECT machine_name, batch_no, epoch_ms(watermark) AS last_status_change_time, status,
       epoch_ms(seen_ms) AS last_seen
FROM (
    SELECT machine_name, batch_no, if(is_first, 'Initializing', 'Healthy') AS status, seen_ms
    FROM lives WHERE is_first OR is_second
    UNION ALL
    SELECT machine_name, expiry, 'Unhealthy', seen_ms FROM lives
)
JOIN clock USING (batch_no)
