SELECT application, regexp_replace(
    COLUMNS(['src_name', 'dst_name', 'label']),
    '[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]', chr(65533), 'g'
)
FROM (
    SELECT DISTINCT application, client || '_s' AS src_name, server || '_d' AS dst_name, label
    FROM (SELECT *, unnest([client, server]) AS ip FROM links)
    JOIN owners USING (ip)
    WHERE application IS NOT NULL
)
