WITH uses AS (
    SELECT client, server, port,
           regexp_replace(client, '^((?:[0-9]{1,3}\.){3})[0-9]{1,3}$', '\10/24') AS client_net
    FROM traffic
)
SELECT client_net, server, min(port) AS port_from, max(port) AS port_to,
       count(DISTINCT client) AS clients
FROM (
    SELECT *, port - dense_rank() OVER (PARTITION BY client_net, server ORDER BY port) AS stretch
    FROM uses
)
GROUP BY client_net, server, stretch
