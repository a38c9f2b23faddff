WITH processes AS (
    SELECT ip_s, ip_d, process,
           string_agg(DISTINCT port, ',' ORDER BY port) AS ports, count(DISTINCT port) AS n_ports
    FROM numeric_oriented
    WHERE ip_s <> ip_d
    GROUP BY ALL
), edges AS (
    SELECT ip_s || '_s' AS src_name, ip_d || '_d' AS dst_name,
           2 * row_number() OVER (ORDER BY ip_s, ip_d) AS place,
           string_agg(process || '(' || ports || ')', ',' ORDER BY process)
               || '-' || sum(n_ports) AS label
    FROM processes
    GROUP BY ip_s, ip_d
), vertices AS (
    SELECT name, row_number() OVER (ORDER BY min(place)) - 1 AS id
    FROM (SELECT src_name AS name, place FROM edges UNION ALL SELECT dst_name, place + 1 FROM edges)
    GROUP BY name
)
SELECT s.id AS src, src_name, d.id AS dst, dst_name, label
FROM edges
JOIN vertices s ON s.name = src_name
JOIN vertices d ON d.name = dst_name
