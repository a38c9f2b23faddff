SELECT id, name, ip, category FROM log_vertices
