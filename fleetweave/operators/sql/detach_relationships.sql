WITH expired AS (
    SELECT node_name
    FROM stored_nodes
    WHERE timestamp_ms <= epoch_ms(TIMESTAMP '2025-03-18 02:00:00' - INTERVAL 30 DAY)
)
SELECT src_name, dst_name, rel_type
FROM stored_relationships
WHERE src_name NOT IN (FROM expired) AND dst_name NOT IN (FROM expired)
