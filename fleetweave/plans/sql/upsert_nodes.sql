SELECT * EXCLUDE (id),
       if(node_name IN (SELECT node_name FROM stored_nodes), 'updated', 'inserted') AS outcome
FROM log_nodes
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM stored_nodes ANTI JOIN log_nodes USING (node_name)
