SELECT l.run_time,
       count(*) AS n_rows,
       count(*) - count(DISTINCT line_id) AS repeats,
       count(DISTINCT line_id) FILTER (ip_1 IS NULL) AS malformed,
       count(DISTINCT line_id) FILTER (ip_1 = ip_2) AS self_loops,
       count(DISTINCT line_id) FILTER (ip_1 <> ip_2) AS usable,
       count(DISTINCT line_id) FILTER (collected_at < l.run_time - INTERVAL 24 HOUR) AS late,
       count(DISTINCT line_id) FILTER (collected_at > l.run_time) AS ahead,
       count(DISTINCT line_id) FILTER (collected_at IS NULL) AS untimed,
       count(DISTINCT host_id) AS hosts
FROM socket_lines l
LEFT JOIN (SELECT DISTINCT line_id, ip_1, ip_2 FROM records) USING (line_id)
GROUP BY l.run_time
