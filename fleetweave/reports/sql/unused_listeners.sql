WITH used AS (
    SELECT host_id, try_cast(port_1 AS INTEGER) AS port
    FROM records
    WHERE regexp_full_match(port_1, '[0-9]{1,5}')
    UNION
    SELECT host_id, port FROM records JOIN port_registry ON service_name = port_1
)
SELECT host_id, port, min(process) AS process,
       coalesce(bool_or(bind_ip IN ('0.0.0.0', '::')), false) AS exposed
FROM listening_sockets
SEMI JOIN records USING (host_id)
ANTI JOIN used USING (host_id, port)
GROUP BY host_id, port
