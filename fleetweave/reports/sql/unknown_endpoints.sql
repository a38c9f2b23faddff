SELECT ip,
       count(DISTINCT client) FILTER (ip = server) AS clients,
       count(DISTINCT server) FILTER (ip = client) AS servers,
       min(run_time) AS first_run, max(run_time) AS last_run, bool_or(ip = ip_1) AS reports
FROM (SELECT *, unnest([client, server]) AS ip FROM traffic)
ANTI JOIN host_inventory USING (ip)
GROUP BY ip
