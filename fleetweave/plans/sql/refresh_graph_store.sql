WITH nodes AS (
    SELECT * EXCLUDE (id) FROM log_nodes
    UNION ALL BY NAME
    SELECT * FROM stored_nodes ANTI JOIN log_nodes USING (node_name)
), relationships AS (
    SELECT src_name, dst_name, label AS rel_type FROM log_edges
    UNION ALL BY NAME
    SELECT * FROM stored_relationships ANTI JOIN log_edges USING (src_name, dst_name)
), expired AS (
    SELECT node_name
    FROM nodes
    WHERE timestamp_ms <= (SELECT max(timestamp_ms) - 30 * 86400000::BIGINT FROM log_nodes)
)
SELECT 'node' AS kind, node_name, '' AS dst_name, ip, category, lastupdatetime, timestamp_ms
FROM nodes
WHERE node_name NOT IN (FROM expired)
UNION ALL BY NAME
SELECT 'relationship' AS kind, src_name AS node_name, dst_name, rel_type
FROM relationships
WHERE src_name NOT IN (FROM expired) AND dst_name NOT IN (FROM expired)
