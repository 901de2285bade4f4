WITH {{beats}}
SELECT machine_name, epoch_ms(min(ms)) AS session_start, epoch_ms(max(ms)) AS session_end,
       count(*) AS beats,
       lead(min(ms)) OVER (PARTITION BY machine_name ORDER BY number) - max(ms) AS silence_after_ms
FROM (
    SELECT *, count(*) FILTER (gap > 1000) OVER (PARTITION BY machine_name ORDER BY ms) AS number
    FROM beats
)
GROUP BY machine_name, number
