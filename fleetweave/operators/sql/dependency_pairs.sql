SELECT DISTINCT ip_s, ip_d FROM oriented WHERE ip_s <> ip_d ORDER BY ip_s, ip_d
