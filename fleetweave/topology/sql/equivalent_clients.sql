SELECT client, min(client) OVER peers AS group_id, count(*) OVER peers AS group_size,
       len(needs) AS servers
FROM (SELECT client, list(server ORDER BY server) AS needs FROM links GROUP BY client)
WINDOW peers AS (PARTITION BY needs)
