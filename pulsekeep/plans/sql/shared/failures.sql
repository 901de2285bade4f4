{{changes}},
failures AS (SELECT machine_name, ms FROM changes WHERE status = 'Unhealthy')
