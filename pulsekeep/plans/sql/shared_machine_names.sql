WITH {{beats}}
SELECT machine_name, count(*) AS active_seconds, count(*) FILTER (n > 2) AS crowded_seconds,
       max(n) AS peak_beats
FROM (SELECT machine_name, count(*) AS n FROM beats GROUP BY machine_name, floor(ms / 1000))
GROUP BY machine_name
HAVING crowded_seconds >= 3 AND 10 * crowded_seconds >= active_seconds
