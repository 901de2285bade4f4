{{logged_heartbeats}},
fetches AS (
    SELECT batch_id,
           row_number() OVER (ORDER BY batch_id) - 1 AS fetch_no,
           max(ms) AS newest,
           max(max(ms)) OVER (
               ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_before,
           max(max(ms)) OVER (
               ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
           ) AS newest_before_previous
    FROM logged_heartbeats
    GROUP BY batch_id
)
