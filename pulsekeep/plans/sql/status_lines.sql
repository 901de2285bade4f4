WITH {{logged_statuses}},
heads AS (SELECT partition_id, max(sequence_number) AS head FROM status_log GROUP BY ALL),
placed AS (SELECT * FROM logged_statuses JOIN heads USING (partition_id)),
{{report_lines}}
SELECT * FROM report_lines
