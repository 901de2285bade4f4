WITH {{feed_changes}}
SELECT f.machine_name, epoch_ms(f.ms) AS failed_at, epoch_ms(f.ms + 300000) AS due_at,
       epoch_ms(h.ms) AS resolved_at
FROM (SELECT * FROM feed_changes WHERE status = 'Unhealthy') f
ASOF LEFT JOIN (SELECT * FROM feed_changes WHERE status = 'Healthy') h
    ON f.machine_name = h.machine_name AND f.ms <= h.ms
WHERE f.ms + 300000 < (SELECT max(ms) FROM feed_changes)
  AND (h.ms IS NULL OR h.ms > f.ms + 300000)
