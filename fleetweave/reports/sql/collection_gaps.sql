WITH runs AS (
    SELECT run_time, row_number() OVER (ORDER BY run_time) AS run_no
    FROM (SELECT DISTINCT run_time FROM records)
), expected AS (
    SELECT host_id, unnest((SELECT list(run_time) FROM runs)) AS run_time
    FROM host_inventory
    WHERE lifecycle = 'active'
), missed AS (
    SELECT host_id, run_time,
           run_no - row_number() OVER (PARTITION BY host_id ORDER BY run_no) AS stretch
    FROM expected
    JOIN runs USING (run_time)
    ANTI JOIN records USING (host_id, run_time)
)
SELECT host_id, min(run_time) AS first_run, max(run_time) AS last_run, count(*) AS runs_missed,
       max(run_time) = (SELECT max(run_time) FROM runs) AS ongoing
FROM missed
GROUP BY host_id, stretch
