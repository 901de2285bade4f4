WITH {{readings}}
SELECT machine_name, epoch_ms(machine_ms) AS machine_time, epoch_ms(enqueued_ms) AS enqueued_time,
       skew - lag(skew) OVER (PARTITION BY machine_name ORDER BY enqueued_ms, machine_ms) AS jump_ms
FROM readings
QUALIFY abs(jump_ms) > 1000
