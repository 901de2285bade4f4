SELECT partition_id, sequence_number,
       max(sequence_number) OVER (PARTITION BY partition_id) AS head,
       head - sequence_number AS lag
FROM status_log
