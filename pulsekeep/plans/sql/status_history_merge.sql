WITH {{changes}},
{{feed_changes}}
SELECT machine_name, epoch_ms(ms) AS last_status_change_time, status,
       epoch_ms(ms)::DATE AS change_date,
       CASE WHEN f.tie IS NULL THEN 'history' WHEN h.tie IS NULL THEN 'feed' ELSE 'both' END
           AS origin
FROM changes h FULL JOIN feed_changes f USING (machine_name, ms, status)
