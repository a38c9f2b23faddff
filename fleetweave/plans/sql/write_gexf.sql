SELECT kind, id, source, target,
       regexp_replace(label, '[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]', chr(65533), 'g')
           AS label
FROM (
    SELECT 'node' AS kind, id, name AS label FROM log_vertices
    UNION ALL BY NAME
    SELECT 'edge' AS kind, src AS source, dst AS target, label FROM log_triplets
)
