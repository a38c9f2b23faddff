SELECT server, port, count(DISTINCT client) FILTER (servers = 1) AS sole_clients,
       count(DISTINCT client) AS clients
FROM (SELECT *, count(DISTINCT server) OVER (PARTITION BY client, port) AS servers FROM traffic)
GROUP BY server, port
HAVING sole_clients > 0
