WITH {{beats}},
alive AS (
    SELECT DISTINCT machine_name, ceil(ms / 1000)::BIGINT + unnest(range(5)) AS second FROM beats
)
SELECT epoch_ms(second * 1000) AS at_time, count(is_alive.second) AS live,
       count(*) FILTER (was_alive.second IS NULL) AS appeared,
       count(*) FILTER (is_alive.second IS NULL) AS vanished
FROM alive is_alive
FULL JOIN (SELECT machine_name, second + 1 AS second FROM alive) was_alive
    USING (machine_name, second)
GROUP BY at_time
