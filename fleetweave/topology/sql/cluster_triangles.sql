WITH edges AS (
    SELECT DISTINCT least(client, server) AS a, greatest(client, server) AS b FROM links
), corners AS (
    SELECT unnest([x.a, x.b, y.b]) AS ip
    FROM edges x
    JOIN edges y ON y.a = x.b
    JOIN edges z ON z.a = x.a AND z.b = y.b
)
SELECT ip, neighbours, coalesce(n, 0) AS triangles,
       if(neighbours > 1, 2 * triangles / (neighbours * (neighbours - 1)), 0) AS clustering
FROM (SELECT ip, count(*) AS neighbours FROM (SELECT unnest([a, b]) AS ip FROM edges) GROUP BY ip)
LEFT JOIN (SELECT ip, count(*) AS n FROM corners GROUP BY ip) USING (ip)
