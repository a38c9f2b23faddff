SELECT server, port, count(*) AS connections, sum(count(*)) OVER ()::BIGINT AS total
FROM traffic
GROUP BY server, port
QUALIFY 1000 * connections >= total
