WITH {{logged_statuses}},
latest AS (
    SELECT partition_id, sequence_number,
           list_position(['Unhealthy', 'Initializing', 'Healthy'], status) AS tie
    FROM logged_statuses
    WHERE machine_name IS NOT NULL AND last_status_change_time IS NOT NULL AND tie IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY machine_name
        ORDER BY last_status_change_time DESC, tie DESC, enqueued_time DESC, partition_id DESC,
                 sequence_number DESC
    )
)
SELECT DISTINCT partition_id, sequence_number,
       make_timestamp(epoch_us(enqueued_time)) AS enqueued_time, machine_name,
       coalesce(octet_length(body), 0) AS body_bytes,
       CASE WHEN epoch_us(f.enqueued_time) >= max(epoch_us(f.enqueued_time)) OVER () - 86400000000
                THEN 'recent'
            WHEN tie IS NOT NULL THEN 'latest'
            WHEN sequence_number = max(sequence_number) OVER (PARTITION BY partition_id) THEN 'head'
       END AS kept_as
FROM status_fields f LEFT JOIN latest USING (partition_id, sequence_number)
QUALIFY kept_as IS NOT NULL
