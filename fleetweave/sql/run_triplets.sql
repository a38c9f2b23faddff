-- The edges of each run's own graph, with that graph's vertex ids.
WITH sorted AS (
    SELECT *, 2 * row_number() OVER (PARTITION BY run_time ORDER BY ip_s, ip_d) AS place
    FROM run_edges
), vertices AS (
    SELECT run_time, name, row_number() OVER (PARTITION BY run_time ORDER BY min(place)) - 1 AS id
    FROM (
        SELECT run_time, src_name AS name, place FROM sorted
        UNION ALL
        SELECT run_time, dst_name, place + 1 FROM sorted
    )
    GROUP BY run_time, name
)
SELECT e.run_time, s.id AS src, src_name, d.id AS dst, dst_name, label
FROM run_edges e
JOIN vertices s ON s.run_time = e.run_time AND s.name = src_name
JOIN vertices d ON d.run_time = e.run_time AND d.name = dst_name
