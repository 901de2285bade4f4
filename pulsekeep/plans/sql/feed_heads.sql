SELECT partition_id, max(sequence_number) AS head, count(DISTINCT sequence_number) AS messages
FROM status_log
GROUP BY partition_id
