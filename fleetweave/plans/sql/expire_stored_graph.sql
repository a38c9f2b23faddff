WITH lapsed AS (
    SELECT node_name
    FROM stored_nodes
    WHERE timestamp_ms <= epoch_ms(TIMESTAMP '2025-03-18 02:00:00' - INTERVAL 30 DAY)
)
SELECT 'node' AS kind, node_name, '' AS dst_name, node_name IN (FROM lapsed) AS expired
FROM stored_nodes
UNION ALL
SELECT 'relationship', src_name, dst_name, src_name IN (FROM lapsed) OR dst_name IN (FROM lapsed)
FROM stored_relationships
