WITH sightings AS (
    SELECT DISTINCT client, server, port, run_time, dense_rank() OVER (ORDER BY run_time) AS run_no
    FROM traffic
), spaced AS (
    SELECT *, run_no - row_number() OVER timeline AS stretch,
           run_no - lag(run_no) OVER timeline - 1 AS gap
    FROM sightings
    WINDOW timeline AS (PARTITION BY client, server, port ORDER BY run_no)
)
SELECT client, server, port, min(run_time) AS first_run, max(run_time) AS last_run,
       count(*) AS runs_seen, max(streak) AS longest_streak, coalesce(max(gap), 0) AS longest_gap
FROM (SELECT *, count(*) OVER (PARTITION BY client, server, port, stretch) AS streak FROM spaced)
GROUP BY client, server, port
