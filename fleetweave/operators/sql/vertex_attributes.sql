SELECT node_name AS name,
       regexp_replace(node_name, '_[^_]*$', '') AS ip,
       if(ends_with(node_name, '_d'), 'TARGET', 'SOURCE') AS category
FROM stored_nodes
