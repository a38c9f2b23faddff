SELECT line_id, hostname, ip_s, ip_d, port, process FROM oriented
