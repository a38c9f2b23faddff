WITH judged AS (
    SELECT *, (port_1 < port_2) <> side_1_serves AS is_reversed,
           EXISTS (FROM traffic b WHERE b.client = t.server AND b.server = t.client) AS has_way_back
    FROM traffic t
)
SELECT port, count(DISTINCT line_id) AS connections,
       count(DISTINCT line_id) FILTER (is_reversed) AS reversed,
       count(DISTINCT (client, server)) FILTER (is_reversed AND NOT has_way_back) AS false_edges
FROM judged
GROUP BY port
