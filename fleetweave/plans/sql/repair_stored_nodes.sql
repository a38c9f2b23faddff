WITH known(name) AS (
    SELECT node_name FROM stored_nodes
    UNION SELECT src_name FROM stored_relationships
    UNION SELECT dst_name FROM stored_relationships
)
SELECT name AS node_name,
       coalesce(s.ip, regexp_replace(name, '_[^_]*$', '')) AS ip,
       coalesce(s.category, if(ends_with(name, '_d'), 'TARGET', 'SOURCE')) AS category,
       lastupdatetime, timestamp_ms,
       CASE WHEN s.node_name IS NULL THEN 'added'
            WHEN s.ip IS NULL OR s.category IS NULL THEN 'filled'
            ELSE 'intact' END AS outcome
FROM known
LEFT JOIN stored_nodes s ON s.node_name = name
