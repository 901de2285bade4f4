WITH {{spells}},
durations AS (
    SELECT (length_ms + 999) // 1000 AS duration_s,
           sum(count(*)) OVER (ORDER BY duration_s DESC)::BIGINT AS at_risk,
           count(end_ms) AS recovered
    FROM spells
    WHERE status = 'Unhealthy'
    GROUP BY duration_s
)
SELECT *, product(1 - recovered / at_risk) OVER (ORDER BY duration_s) AS still_down
FROM durations
WHERE recovered > 0
