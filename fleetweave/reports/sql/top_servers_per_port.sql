SELECT port, row_number() OVER (PARTITION BY port ORDER BY clients DESC, server) AS place,
       server, clients, clients / port_clients AS share
FROM (SELECT port, server, count(DISTINCT client) AS clients FROM traffic GROUP BY ALL)
JOIN (SELECT port, count(DISTINCT client) AS port_clients FROM traffic GROUP BY ALL) USING (port)
QUALIFY place <= 10
