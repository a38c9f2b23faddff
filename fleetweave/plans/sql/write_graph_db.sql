SELECT 'node' AS kind, id // 100 AS batch_no, node_name, '' AS dst_name,
       ip, category, lastupdatetime, timestamp_ms
FROM log_nodes
UNION ALL BY NAME
SELECT 'relationship' AS kind, (row_number() OVER (ORDER BY src, dst) - 1) // 100 AS batch_no,
       src_name AS node_name, dst_name, label AS rel_type
FROM log_triplets
UNION ALL BY NAME
SELECT DISTINCT 'expire' AS kind, 0 AS batch_no, '' AS node_name, '' AS dst_name,
       timestamp_ms - 30 * 86400000::BIGINT AS timestamp_ms
FROM log_nodes
