WITH {{logged_heartbeats}},
messages AS (
    SELECT machine_name, ms, count(*) OVER () AS total,
           count(*) OVER (PARTITION BY partition_id) AS in_partition,
           row_number() OVER (PARTITION BY partition_id ORDER BY sequence_number) - 1 AS earlier
    FROM (SELECT DISTINCT partition_id, sequence_number, machine_name, ms FROM logged_heartbeats)
),
batched AS (
    SELECT earlier // (((total + 15) // 16 * in_partition + total - 1) // total) AS batch_no,
           machine_name, ms
    FROM messages
),
arrivals AS (
    SELECT 0 AS run, 1000 AS grace_ms, * FROM batched
    UNION ALL
    SELECT 0, 1000, max(batch_no) + 1, NULL, NULL FROM batched
),
{{liveness_rules}}
SELECT * EXCLUDE (run) FROM published
