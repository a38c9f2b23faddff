-- The inventory row that each address belongs to.
SELECT *
FROM host_inventory
WHERE ip IS NOT NULL
QUALIFY host_id = max(host_id) OVER (PARTITION BY ip)
