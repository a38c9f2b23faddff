-- Connections between two addresses whose ports are both numbers.
SELECT *,
       own_port < peer_port AS side_1_serves,
       if(own_port < peer_port, ip_2, ip_1) AS client,
       greatest(own_port, peer_port) AS client_port,
       if(own_port < peer_port, ip_1, ip_2) AS server,
       least(own_port, peer_port) AS port
FROM (
    SELECT *, try_cast(port_1 AS INTEGER) AS own_port, try_cast(port_2 AS INTEGER) AS peer_port
    FROM records
    WHERE ip_1 <> ip_2
      AND regexp_full_match(port_1, '[0-9]{1,5}')
      AND regexp_full_match(port_2, '[0-9]{1,5}')
)
