SELECT client, server, port,
       c.environment AS client_environment, s.environment AS server_environment,
       count(DISTINCT run_time) AS runs, max(run_time) AS last_run,
       string_agg(DISTINCT process, ' ' ORDER BY process) AS processes
FROM traffic
JOIN owners c ON c.ip = client
JOIN owners s ON s.ip = server
WHERE c.environment <> s.environment
GROUP BY ALL
