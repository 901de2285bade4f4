-- Needs `arrivals` (run, grace_ms, batch_no, machine_name, ms); a null ms marks an empty batch.
watermarks AS (
    SELECT run, grace_ms, batch_no,
           greatest(max(max(ms)) OVER (
               PARTITION BY run ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - 30000, 0) AS watermark
    FROM arrivals
    GROUP BY run, grace_ms, batch_no
),
clock AS (
    SELECT run, batch_no, watermark,
           lag(watermark, 1, 0) OVER (PARTITION BY run ORDER BY batch_no) AS cutoff,
           (SELECT min(x.batch_no) FROM watermarks x
            WHERE x.run = b.run AND x.watermark > b.watermark + b.grace_ms) AS expiry
    FROM watermarks b
),
presence AS (
    SELECT *,
           lead(batch_no) OVER life AS next_batch,
           lag(batch_no) OVER life IS NULL OR (lag(expiry) OVER life < batch_no) IS TRUE AS opens,
           expiry IS NOT NULL AND (expiry < next_batch) IS NOT FALSE AS expires
    FROM (
        SELECT run, machine_name, batch_no, watermark, expiry, max(ms) AS newest
        FROM arrivals JOIN clock USING (run, batch_no)
        WHERE ms > cutoff
        GROUP BY ALL
    )
    WINDOW life AS (PARTITION BY run, machine_name ORDER BY batch_no)
),
published AS (
    SELECT run, machine_name, batch_no, epoch_ms(watermark) AS last_status_change_time, status
    FROM (
        SELECT run, machine_name, batch_no, 'Initializing' AS status FROM presence WHERE opens
        UNION ALL
        SELECT run, machine_name, batch_no, 'Healthy' FROM presence
        QUALIFY NOT opens AND lag(opens) OVER (PARTITION BY run, machine_name ORDER BY batch_no)
        UNION ALL
        SELECT run, machine_name, expiry, 'Unhealthy' FROM presence WHERE expires
    )
    JOIN clock USING (run, batch_no)
)
