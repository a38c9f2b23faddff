-- The graph of the whole log.
SELECT s.id AS src, src_name, d.id AS dst, dst_name, label
FROM log_edges
JOIN log_vertices s ON s.name = src_name
JOIN log_vertices d ON d.name = dst_name
