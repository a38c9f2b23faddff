SELECT DISTINCT ip_s, ip_d, port, process FROM oriented WHERE ip_s <> ip_d
