WITH {{feed_changes}}
SELECT machine_name, epoch_ms(ms) AS valid_from, status,
       epoch_ms(lead(ms) OVER (PARTITION BY machine_name ORDER BY ms, tie)) AS valid_to,
       valid_to IS NULL AS is_current
FROM (
    SELECT * FROM feed_changes
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY machine_name ORDER BY ms, tie)
)
