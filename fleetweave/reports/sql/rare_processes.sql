WITH programs AS (
    SELECT DISTINCT host_id, host_role, regexp_replace(
        translate(process, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '\.exe$', ''
    ) AS program
    FROM records
    JOIN host_inventory USING (host_id)
    WHERE host_role IS NOT NULL
)
SELECT host_id, program, host_role,
       count(*) OVER (PARTITION BY host_role, program) AS program_hosts,
       count(DISTINCT host_id) OVER (PARTITION BY host_role) AS role_hosts
FROM programs
QUALIFY program_hosts = 1 OR 100 * program_hosts <= role_hosts
