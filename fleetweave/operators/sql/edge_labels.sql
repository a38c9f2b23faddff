SELECT ip_s, ip_d, conn_count, label FROM log_edges
