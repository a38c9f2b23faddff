SELECT coalesce(c.application, 'unknown') AS client_application,
       coalesce(s.application, 'unknown') AS server_application,
       count(DISTINCT (client, server)) AS pairs, count(DISTINCT port) AS ports,
       count(DISTINCT (run_time, client, client_port, server, port)) AS sockets
FROM traffic
LEFT JOIN owners c ON c.ip = client
LEFT JOIN owners s ON s.ip = server
GROUP BY ALL
