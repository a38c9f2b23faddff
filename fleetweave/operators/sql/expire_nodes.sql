SELECT node_name, ip, category, lastupdatetime, timestamp_ms
FROM stored_nodes
WHERE timestamp_ms IS NULL
   OR timestamp_ms > epoch_ms(TIMESTAMP '2025-03-18 02:00:00' - INTERVAL 30 DAY)
