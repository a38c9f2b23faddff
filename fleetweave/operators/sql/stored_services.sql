WITH bodies AS (
    SELECT src_name, dst_name, regexp_replace(rel_type, '-[0-9]+$', '') AS body
    FROM stored_relationships
    WHERE regexp_matches(rel_type, '-[0-9]+$')
), entries AS (
    SELECT src_name, dst_name,
           unnest(regexp_extract_all(body, '(?s)(.+?)\(([^()]*)\)(?:,|$)', 1)) AS process,
           unnest(regexp_extract_all(body, '(?s)(.+?)\(([^()]*)\)(?:,|$)', 2)) AS ports
    FROM bodies
)
SELECT DISTINCT src_name, dst_name, process, port
FROM (SELECT *, unnest(string_split(ports, ',')) AS port FROM entries)
WHERE port <> ''
