WITH {{fetches}},
positions AS (SELECT DISTINCT partition_id, sequence_number, ms, batch_id FROM logged_heartbeats),
moments AS (SELECT batch_id AS after, greatest(newest, newest_before) AS now FROM fetches)
SELECT after AS batch_id, partition_id,
       count(*) FILTER (p.batch_id = after) AS fetched,
       max(sequence_number) FILTER (p.batch_id <= after) AS read_to,
       count(*) FILTER (p.batch_id > after AND ms <= now) AS backlog,
       coalesce(now - min(ms) FILTER (p.batch_id > after AND ms <= now), 0) AS lag_ms
FROM (SELECT *, unnest((SELECT list(after) FROM moments)) AS after FROM positions) p
JOIN moments USING (after)
GROUP BY after, now, partition_id
