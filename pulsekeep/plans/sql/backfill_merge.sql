WITH {{heard}},
{{ticks}}
SELECT t.machine_name, epoch_ms(t.ms) AS event_time,
       CASE WHEN (t.ms BETWEEN (SELECT min(ms) FROM heard) AND (SELECT max(ms) FROM heard))
                IS NOT TRUE THEN 'out_of_range'
            WHEN h.ms >= t.ms - 250 THEN 'delivered'
            ELSE 'added' END AS action
FROM ticks t ASOF LEFT JOIN heard h ON t.machine_name = h.machine_name AND t.ms + 250 >= h.ms
