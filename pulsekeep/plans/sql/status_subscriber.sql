WITH {{logged_statuses}},
heads AS (
    SELECT partition_id, batch_id,
           max(max(sequence_number)) OVER (PARTITION BY partition_id ORDER BY batch_id) AS head
    FROM status_log
    GROUP BY partition_id, batch_id
),
placed AS (SELECT * FROM logged_statuses JOIN heads USING (partition_id, batch_id)),
{{report_lines}}
SELECT * FROM report_lines
