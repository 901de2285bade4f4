logged_heartbeats AS (
    SELECT *,
           epoch_ms(date_trunc('millisecond', enqueued_time)) AS ms,
           json_extract_string(json, '$.machine_name') AS machine_name,
           json_extract_string(json, '$.machine_time') AS machine_time,
           CASE WHEN regexp_full_match(
               machine_time,
               '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,7})?(Z|[+-]\d\d:\d\d)'
           ) THEN try_cast(machine_time AS TIMESTAMPTZ) END AS machine_instant
    FROM (
        SELECT *, make_timestamp(epoch_us(enqueued_time)) AS event_time,
               decode(body, 'replace') AS text, if(json_valid(text), text, NULL) AS json
        FROM heartbeat_log
    )
)
