WITH {{streamed_log}}
SELECT machine_name, batch_id, last_status_change_time, status
FROM published JOIN fetches ON batch_no = fetch_no
