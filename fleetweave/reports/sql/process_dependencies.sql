SELECT client, client_process, server, port, server_process, count(*) AS sockets
FROM (
    SELECT run_time, client, client_port, server, port,
           coalesce(min(process) FILTER (NOT side_1_serves), '') AS client_process,
           coalesce(min(process) FILTER (side_1_serves), '') AS server_process
    FROM traffic
    GROUP BY ALL
)
GROUP BY ALL
