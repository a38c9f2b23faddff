SELECT line_id, hostname IS NOT NULL AS is_valid, hostname, ip_1, port_1, ip_2, port_2, process
FROM socket_lines
LEFT JOIN (SELECT DISTINCT * FROM records) USING (line_id)
