SELECT src_name, dst_name,
       if(s.node_name IS NULL, 'none', s.ip) AS src_ip, s.category AS src_category,
       if(d.node_name IS NULL, 'none', d.ip) AS dst_ip, d.category AS dst_category,
       rel_type AS label
FROM stored_relationships
LEFT JOIN stored_nodes s ON s.node_name = src_name
LEFT JOIN stored_nodes d ON d.node_name = dst_name
