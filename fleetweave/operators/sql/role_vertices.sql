SELECT src_name AS name, ip_s AS ip, 'SOURCE' AS category,
       ip_s AS first_client, min(ip_d) AS first_server
FROM log_edges
GROUP BY src_name, ip_s
UNION ALL
SELECT dst_name, ip_d, 'TARGET', min(ip_s), ip_d
FROM log_edges
GROUP BY dst_name, ip_d
