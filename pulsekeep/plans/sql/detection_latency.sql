WITH {{replayed_history}},
reports AS (
    SELECT p.machine_name, (s.slot + 1) * 500 AS detected,
           max(ms) FILTER (ms < s.slot * 500) AS last_ms,
           min(ms) FILTER (ms >= (s.slot + 1) * 500) AS next_ms
    FROM published p
    JOIN (SELECT DISTINCT batch_no, slot FROM slotted) s USING (batch_no)
    JOIN heard h ON h.machine_name IS NOT DISTINCT FROM p.machine_name
    WHERE status = 'Unhealthy'
    GROUP BY p.machine_name, s.slot
)
SELECT machine_name, epoch_ms(detected) AS detected_at, epoch_ms(last_ms) AS last_seen,
       detected - last_ms AS latency_ms, epoch_ms(next_ms) AS next_seen,
       (next_ms - last_ms <= 5000) IS TRUE AS false_alarm
FROM reports
