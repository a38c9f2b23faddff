WITH uses AS (
    SELECT DISTINCT client, server, port, run_time,
           run_time = min(run_time) OVER (PARTITION BY client, server, port) AS is_new,
           min(run_time) OVER (PARTITION BY client) AS first_run
    FROM traffic
)
SELECT client, run_time, count(*) AS targets, count(*) FILTER (is_new) AS new_targets,
       count(DISTINCT server) FILTER (is_new) AS new_target_servers
FROM uses
WHERE run_time > first_run
GROUP BY client, run_time
HAVING new_targets >= 20
