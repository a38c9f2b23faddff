WITH main AS (
    SELECT server, port, process AS main_process
    FROM traffic
    WHERE side_1_serves
    GROUP BY server, port, process
    QUALIFY row_number() OVER (
        PARTITION BY server, port ORDER BY count(DISTINCT line_id) DESC, process
    ) = 1
), registered AS (
    SELECT port, min(service_name) AS service_name FROM port_registry GROUP BY port
)
SELECT server, port, service_name, main_process, count(DISTINCT client) AS clients,
       count(DISTINCT (run_time, client, client_port)) AS sockets,
       min(run_time) AS first_run, max(run_time) AS last_run
FROM traffic
LEFT JOIN main USING (server, port)
LEFT JOIN registered USING (port)
GROUP BY ALL
