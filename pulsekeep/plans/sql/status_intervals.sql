WITH {{changes}}
SELECT machine_name, row_number() OVER timeline AS version, status, epoch_ms(ms) AS valid_from,
       epoch_ms(lead(ms) OVER timeline) AS valid_to, lead(ms) OVER timeline - ms AS duration_ms
FROM (
    SELECT * FROM changes
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY machine_name ORDER BY ms, tie)
)
WINDOW timeline AS (PARTITION BY machine_name ORDER BY ms, tie)
