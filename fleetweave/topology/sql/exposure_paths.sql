WITH RECURSIVE walk(ip, hops, entry_ip, route) USING KEY (ip) AS (
    SELECT DISTINCT ip, 0::BIGINT, ip, ip
    FROM (SELECT unnest([client, server]) AS ip FROM links)
    ANTI JOIN host_inventory USING (ip)
    UNION ALL
    SELECT server, min(walk.hops) + 1, arg_min(walk.entry_ip, client),
           arg_min(walk.route, client) || ' > ' || server
    FROM walk
    JOIN links ON client = walk.ip
    ANTI JOIN recurring.walk known ON known.ip = server
    GROUP BY server
)
SELECT * FROM walk WHERE hops > 0
