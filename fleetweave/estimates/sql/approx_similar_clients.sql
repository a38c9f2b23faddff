WITH needs AS (
    SELECT client, server, count(*) OVER (PARTITION BY client) AS servers
    FROM links
    QUALIFY servers >= 5
)
SELECT a.client AS client_a, b.client AS client_b, count(*) AS shared,
       shared / (a.servers + b.servers - shared) AS similarity
FROM needs a
JOIN needs b ON b.server = a.server AND b.client > a.client
GROUP BY a.client, b.client, a.servers, b.servers
HAVING similarity >= 0.75
