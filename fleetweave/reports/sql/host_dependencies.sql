WITH claims AS (
    SELECT ip_1 AS ip, run_time, min(translate(
        split_part(hostname, '.', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )) AS name
    FROM traffic
    GROUP BY ALL
), named AS (
    SELECT coalesce(c.name, client) AS client_name, coalesce(s.name, server) AS server_name,
           port, t.run_time
    FROM traffic t
    ASOF LEFT JOIN claims c ON c.ip = t.client AND t.run_time >= c.run_time
    ASOF LEFT JOIN claims s ON s.ip = t.server AND t.run_time >= s.run_time
)
SELECT client_name, server_name, count(DISTINCT port) AS ports,
       min(run_time) AS first_run, max(run_time) AS last_run
FROM named
WHERE client_name <> server_name
GROUP BY ALL
