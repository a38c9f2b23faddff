-- Records as client and server, with ports compared as text.
SELECT line_id, run_time, hostname,
       if(port_1 < port_2, ip_2, ip_1) AS ip_s,
       if(port_1 < port_2, ip_1, ip_2) AS ip_d,
       if(port_1 < port_2, port_1, port_2) AS port,
       process
FROM records
