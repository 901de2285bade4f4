WITH {{logged_heartbeats}}
SELECT partition_id, verdict, count(*) AS messages, sum(size)::BIGINT AS body_bytes,
       min(sequence_number) AS first_sequence_number
FROM (
    SELECT DISTINCT partition_id, sequence_number, coalesce(octet_length(body), 0) AS size,
           CASE WHEN size = 0 THEN 'no_body'
                WHEN json IS NULL THEN 'not_json'
                WHEN json_type(json) <> 'OBJECT' THEN 'not_object'
                WHEN machine_name IS NULL THEN 'no_name'
                WHEN machine_name = '' THEN 'empty_name'
                WHEN machine_instant IS NULL THEN 'bad_time'
                ELSE 'ok' END AS verdict
    FROM logged_heartbeats
)
GROUP BY partition_id, verdict
