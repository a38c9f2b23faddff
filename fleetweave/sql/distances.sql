-- The fewest hops from each client to every other address that it reaches.
WITH RECURSIVE walk(client, server, hops) USING KEY (client, server) AS (
    SELECT client, server, 1::BIGINT FROM links
    UNION ALL
    SELECT DISTINCT walk.client, links.server, walk.hops + 1
    FROM walk
    JOIN links ON links.client = walk.server AND links.server <> walk.client
    ANTI JOIN recurring.walk known ON known.client = walk.client AND known.server = links.server
)
SELECT * FROM walk
