status_fields AS (
    SELECT *,
           json_type(json) AS kind,
           json_extract_string(json, '$.machine_name') AS machine_name,
           json_extract_string(json, '$.last_status_change_time') AS time_text,
           json_extract_string(json, '$.status') AS status
    FROM (
        SELECT *, decode(body, 'replace') AS text, if(json_valid(text), text, NULL) AS json
        FROM status_log
    )
),
logged_statuses AS (
    SELECT partition_id, sequence_number, enqueued_time, batch_id, machine_name, status,
           CASE WHEN regexp_full_match(
               time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-][\d:]+)'
           ) THEN date_trunc(
               'millisecond', make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ)))
           ) END AS last_status_change_time,
           kind IS DISTINCT FROM 'OBJECT'
               OR (time_text IS NOT NULL AND last_status_change_time IS NULL) AS corrupt
    FROM status_fields
    WHERE kind IS DISTINCT FROM 'NULL'
)
