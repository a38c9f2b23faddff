WITH ends AS (
    SELECT client, server, run_time, unnest([client, server]) AS ip,
           run_time > (SELECT max(run_time) FROM socket_lines) - INTERVAL 168 HOUR AS is_recent
    FROM traffic
)
SELECT host_id,
       count(DISTINCT client) FILTER (is_recent AND ip = server) AS clients,
       count(DISTINCT server) FILTER (is_recent AND ip = client) AS servers,
       max(run_time) AS last_run,
       CASE WHEN lifecycle IN ('retired', 'retiring') AND clients > 0 THEN 'still_used'
            WHEN lifecycle = 'active' AND clients = 0 AND servers = 0 THEN 'idle'
            ELSE 'ok' END AS verdict
FROM host_inventory
LEFT JOIN ends USING (ip)
GROUP BY host_id, lifecycle
