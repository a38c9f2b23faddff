-- Records as client and server, with ports compared as numbers where both are numbers.
SELECT line_id, hostname,
       if(side_1_serves, ip_2, ip_1) AS ip_s,
       if(side_1_serves, ip_1, ip_2) AS ip_d,
       if(side_1_serves, port_1, port_2) AS port,
       process
FROM (
    SELECT *, if(
        regexp_full_match(port_1, '[0-9]{1,5}') AND regexp_full_match(port_2, '[0-9]{1,5}'),
        try_cast(port_1 AS INTEGER) < try_cast(port_2 AS INTEGER),
        port_1 < port_2
    ) AS side_1_serves
    FROM records
)
