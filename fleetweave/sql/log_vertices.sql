-- The vertices of the whole log, numbered by their first place in the sorted pairs.
WITH sorted AS (SELECT *, 2 * row_number() OVER (ORDER BY ip_s, ip_d) AS place FROM log_edges)
SELECT row_number() OVER (ORDER BY min(place)) - 1 AS id, name, ip, category
FROM (
    SELECT src_name AS name, ip_s AS ip, 'SOURCE' AS category, place FROM sorted
    UNION ALL
    SELECT dst_name, ip_d, 'TARGET', place + 1 FROM sorted
)
GROUP BY name, ip, category
