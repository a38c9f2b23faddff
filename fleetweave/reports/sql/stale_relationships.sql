WITH seen AS (
    SELECT name, max(run_time) AS last_run
    FROM (SELECT unnest([src_name, dst_name]) AS name, run_time FROM run_edges)
    GROUP BY name
)
SELECT src_name, dst_name, rel_type, s.last_run AS src_last_run, d.last_run AS dst_last_run
FROM stored_relationships
JOIN seen s ON s.name = src_name
JOIN seen d ON d.name = dst_name
ANTI JOIN run_edges USING (src_name, dst_name)
