SELECT ip,
       count(*) FILTER (ip = server) AS clients,
       count(*) FILTER (ip = client) AS servers,
       count(*) FILTER (ip = client AND is_mutual) AS mutual,
       CASE WHEN clients = 0 THEN 'client' WHEN servers = 0 THEN 'server' ELSE 'both' END AS kind
FROM (
    SELECT client, server, unnest([client, server]) AS ip,
           EXISTS (FROM links b WHERE b.client = l.server AND b.server = l.client) AS is_mutual
    FROM links l
)
GROUP BY ip
