-- The labelled edges of each run alone.
SELECT run_time, ip_s, ip_d, ip_s || '_s' AS src_name, ip_d || '_d' AS dst_name,
       string_agg(process || '(' || ports || ')', ',' ORDER BY process)
           || '-' || sum(n_ports) AS label
FROM (
    SELECT run_time, ip_s, ip_d, process,
           string_agg(DISTINCT port, ',' ORDER BY port) AS ports, count(DISTINCT port) AS n_ports
    FROM oriented
    WHERE ip_s <> ip_d
    GROUP BY ALL
)
GROUP BY run_time, ip_s, ip_d
