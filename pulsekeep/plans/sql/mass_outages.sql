WITH {{failures}},
fleet AS (SELECT count(DISTINCT machine_name) FROM status_history),
slotted AS (SELECT *, floor(ms / 300000)::BIGINT AS slot FROM failures),
alarming AS (
    SELECT slot, slot - row_number() OVER (ORDER BY slot) AS incident
    FROM slotted
    GROUP BY slot
    HAVING count(DISTINCT machine_name) >= 3 AND 20 * count(DISTINCT machine_name) >= (FROM fleet)
)
SELECT epoch_ms(min(slot) * 300000) AS incident_start,
       epoch_ms((max(slot) + 1) * 300000) AS incident_end,
       count(*) AS failures, count(DISTINCT machine_name) AS machines,
       machines / (FROM fleet) AS fleet_share
FROM slotted JOIN alarming USING (slot)
GROUP BY incident
