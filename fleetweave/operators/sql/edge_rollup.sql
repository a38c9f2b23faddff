SELECT ip_s, ip_d,
       string_agg(DISTINCT process, ' ' ORDER BY process) AS processes,
       count(DISTINCT (process, port)) AS conn_count
FROM oriented
WHERE ip_s <> ip_d
GROUP BY ip_s, ip_d
