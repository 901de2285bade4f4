WITH {{linked_machines}}
SELECT * FROM linked_machines
