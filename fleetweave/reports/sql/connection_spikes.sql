WITH loads AS (
    SELECT server, run_time, count(DISTINCT (client, client_port, port)) AS sockets
    FROM traffic
    GROUP BY ALL
), norms AS (
    SELECT server, median(sockets::DOUBLE) AS usual, mad(sockets::DOUBLE) AS spread
    FROM loads
    GROUP BY server
    HAVING count(*) >= 5
)
SELECT server, run_time, sockets, usual, spread
FROM loads
JOIN norms USING (server)
WHERE sockets > usual + 5 * greatest(spread, 1)
