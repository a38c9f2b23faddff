WITH visits AS (
    SELECT DISTINCT server, client, run_time,
           min(run_time) OVER (PARTITION BY server, client) AS first_run
    FROM traffic
)
SELECT r.server, r.run_time,
       count(*) FILTER (v.run_time = r.run_time) AS clients,
       count(DISTINCT client) AS clients_7d,
       count(*) FILTER (first_run = r.run_time) AS new_clients
FROM (SELECT DISTINCT server, run_time FROM visits) r
JOIN visits v
  ON v.server = r.server
 AND v.run_time <= r.run_time
 AND v.run_time > r.run_time - INTERVAL 168 HOUR
GROUP BY r.server, r.run_time
