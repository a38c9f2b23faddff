WITH holders AS (
    SELECT ip_1 AS ip, run_time, host_id
    FROM records
    WHERE host_id IS NOT NULL AND ip_1 <> ip_2
    GROUP BY ip_1, run_time, host_id
    QUALIFY row_number() OVER (
        PARTITION BY ip_1, run_time ORDER BY count(DISTINCT line_id) DESC, host_id
    ) = 1
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY run_time)
                  - row_number() OVER (PARTITION BY ip, host_id ORDER BY run_time) AS stretch
    FROM holders
)
SELECT ip, host_id, min(run_time) AS valid_from,
       lead(min(run_time)) OVER (PARTITION BY ip ORDER BY min(run_time)) AS valid_to,
       count(*) AS runs_seen
FROM stretches
GROUP BY ip, host_id, stretch
