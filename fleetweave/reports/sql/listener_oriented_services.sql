WITH listeners AS (
    SELECT ip, port FROM listening_sockets JOIN host_inventory USING (host_id)
), judged AS (
    SELECT *,
           EXISTS (FROM listeners l WHERE l.ip = client AND l.port = client_port) AS client_listens,
           EXISTS (FROM listeners l WHERE l.ip = server AND l.port = t.port) AS server_listens
    FROM traffic t
), turned AS (
    SELECT *, client_listens AND NOT server_listens AS turns FROM judged
)
SELECT if(turns, t.server, t.client) AS client,
       if(turns, t.client, t.server) AS server,
       if(turns, t.client_port, t.port) AS port,
       count(DISTINCT line_id) AS connections,
       count(DISTINCT line_id) FILTER (client_listens <> server_listens) AS confirmed,
       count(DISTINCT line_id) FILTER (turns) AS corrected
FROM turned t
GROUP BY 1, 2, 3
