WITH {{fetches}},
closings AS (
    SELECT fetch_no FROM fetches
    WHERE (fetch_no % 4 = 3 OR fetch_no = (SELECT max(fetch_no) FROM fetches))
      AND newest > greatest(newest_before, 30000)
),
numbered AS (
    SELECT *, fetch_no + (SELECT count(*) FROM closings c WHERE c.fetch_no < f.fetch_no) AS batch_no
    FROM fetches f
),
arrivals AS (
    SELECT 0 AS run, 1000 AS grace_ms, batch_no, machine_name, ms
    FROM logged_heartbeats JOIN numbered USING (batch_id)
    UNION ALL
    SELECT 0, 1000, batch_no + 1, NULL, NULL FROM closings JOIN numbered USING (fetch_no)
),
{{liveness_rules}}
SELECT * EXCLUDE (run) FROM published
