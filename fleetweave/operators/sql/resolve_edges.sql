WITH numbered AS (
    SELECT node_name, row_number() OVER (ORDER BY node_name) - 1 AS id FROM stored_nodes
)
SELECT s.id AS src, d.id AS dst, rel_type AS label
FROM stored_relationships
JOIN numbered s ON s.node_name = src_name
JOIN numbered d ON d.node_name = dst_name
