SELECT line_id, hostname, ip_1, port_1, ip_2, port_2, process FROM records
