WITH steps AS (
    SELECT run_time, lag(run_time) OVER (ORDER BY run_time) AS previous_run
    FROM (SELECT DISTINCT run_time FROM traffic)
    QUALIFY previous_run IS NOT NULL
), snapshots AS (
    SELECT run_time, client, server, array_to_string(list_sort(list(DISTINCT port)), ',') AS ports
    FROM traffic
    GROUP BY run_time, client, server
), earlier AS (
    SELECT steps.run_time, client, server, ports AS old_ports
    FROM steps
    JOIN snapshots ON snapshots.run_time = previous_run
), later AS (
    SELECT run_time, client, server, ports AS new_ports FROM steps JOIN snapshots USING (run_time)
)
SELECT run_time, client, server,
       CASE WHEN old_ports IS NULL THEN 'added'
            WHEN new_ports IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       old_ports, new_ports
FROM earlier
FULL JOIN later USING (run_time, client, server)
WHERE old_ports IS DISTINCT FROM new_ports
