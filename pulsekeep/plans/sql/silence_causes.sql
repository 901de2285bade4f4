WITH {{beats}},
{{ticks}},
silences AS (SELECT machine_name, ms - gap AS start_ms, ms AS end_ms FROM beats WHERE gap > 2000),
counted AS (
    SELECT s.machine_name, start_ms, count(*) FILTER (t.ms < end_ms) AS n
    FROM ticks t ASOF JOIN silences s ON t.machine_name = s.machine_name AND t.ms > start_ms
    GROUP BY ALL
)
SELECT machine_name, epoch_ms(start_ms) AS silence_start, epoch_ms(end_ms) AS silence_end,
       end_ms - start_ms AS silence_ms, coalesce(n, 0) AS ticks,
       if(n * 1000 >= silence_ms, 'network', 'unexplained') AS cause
FROM silences LEFT JOIN counted USING (machine_name, start_ms)
