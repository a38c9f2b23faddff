SELECT server, port, count(*) AS channels, count(*) FILTER (runs >= 5) AS long_lived,
       count(DISTINCT client) FILTER (runs >= 5) AS pinned_clients, max(runs) AS max_runs
FROM (
    SELECT client, client_port, server, port, count(DISTINCT run_time) AS runs
    FROM traffic
    GROUP BY ALL
)
GROUP BY server, port
HAVING long_lived > 0
