SELECT log_name, partition_id,
       lag(sequence_number) OVER numbering + 1 AS first_missing,
       sequence_number - 1 AS last_missing,
       sequence_number - first_missing AS missing,
       make_timestamp(epoch_us(lag(enqueued_time) OVER numbering)) AS time_before,
       make_timestamp(epoch_us(enqueued_time)) AS time_after
FROM (
    SELECT 'heartbeat_log' AS log_name, * FROM heartbeat_log
    UNION ALL
    SELECT 'status_log', * FROM status_log
)
WINDOW numbering AS (PARTITION BY log_name, partition_id ORDER BY sequence_number)
QUALIFY missing > 0
