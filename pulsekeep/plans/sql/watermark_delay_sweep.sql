WITH {{fetches}},
delays AS (SELECT unnest([0, 5, 10, 30, 60, 120]) AS delay_s),
sightings AS (
    SELECT delay_s, machine_name, count(*) AS total,
           count(*) FILTER (ms <= greatest(newest_before_previous - delay_s * 1000, 0)) AS late
    FROM logged_heartbeats
    JOIN (SELECT *, unnest((SELECT list(delay_s) FROM delays)) AS delay_s FROM fetches)
        USING (batch_id)
    GROUP BY delay_s, machine_name, batch_id
)
SELECT delay_s, coalesce(sum(late), 0)::BIGINT AS late_rows,
       count(DISTINCT [machine_name]) FILTER (late > 0) AS machines_hit,
       count(*) FILTER (late = total) AS lost_sightings
FROM delays LEFT JOIN sightings USING (delay_s)
GROUP BY delay_s
