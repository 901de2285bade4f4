WITH {{beats}},
minutes AS (
    SELECT machine_name, floor(ms / 60000)::BIGINT AS minute, count(*) AS n, max(ms) AS last_ms
    FROM beats
    GROUP BY ALL
),
shown AS (SELECT DISTINCT machine_name, minute + unnest(range(6)) AS minute FROM minutes)
SELECT machine_name, epoch_ms(minute * 60000) AS minute_start, coalesce(n, 0) AS beats,
       least(coalesce(n, 0) / 120, 1) AS coverage,
       epoch_ms(max(last_ms) OVER (PARTITION BY machine_name ORDER BY minute)) AS last_seen
FROM shown LEFT JOIN minutes USING (machine_name, minute)
WHERE minute <= (SELECT max(minute) FROM minutes)
