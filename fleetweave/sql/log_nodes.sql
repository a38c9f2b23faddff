-- The vertices of the whole log as nodes, stamped with its latest run time.
SELECT id, name AS node_name, ip, category,
       (SELECT strftime(max(run_time) AT TIME ZONE 'UTC', '%d-%m-%Y') FROM socket_lines)
           AS lastupdatetime,
       (SELECT epoch_us(max(run_time)) // 1000 FROM socket_lines) AS timestamp_ms
FROM log_vertices
