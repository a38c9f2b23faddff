SELECT ip_s, ip_d, process,
       string_agg(DISTINCT port, ',' ORDER BY port) AS ports,
       count(DISTINCT port) AS n_ports,
       sum(count(DISTINCT port)) OVER (PARTITION BY ip_s, ip_d)::BIGINT AS conn_count
FROM oriented
WHERE ip_s <> ip_d
GROUP BY ip_s, ip_d, process
