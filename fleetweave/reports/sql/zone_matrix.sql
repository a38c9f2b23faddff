WITH plan AS (
    SELECT subnet_id, zone_name, split_part(cidr, '/', 1) AS ip,
           try_cast(split_part(cidr, '/', 2) AS INTEGER) AS bits
    FROM subnets
    WHERE regexp_full_match(cidr, '[^/]*/[0-9]{1,2}')
), octets AS (
    SELECT ip, try_cast(string_split(ip, '.') AS BIGINT[]) AS o
    FROM (SELECT unnest([client, server]) AS ip FROM traffic UNION SELECT ip FROM plan)
    WHERE regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
), numbers AS (
    SELECT ip, ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] AS number
    FROM octets
    WHERE list_max(o) <= 255
), ranges AS (
    SELECT subnet_id, zone_name, bits, (2 ** (32 - bits))::BIGINT AS width,
           number - number % width AS low
    FROM plan
    JOIN numbers USING (ip)
    WHERE bits <= 32
), zones AS (
    SELECT ip, zone_name
    FROM numbers
    JOIN ranges ON number >= low AND number < low + width
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY bits DESC, subnet_id DESC) = 1
)
SELECT coalesce(c.zone_name, 'unknown') AS client_zone,
       coalesce(s.zone_name, 'unknown') AS server_zone,
       port, count(DISTINCT (client, server)) AS pairs, count(DISTINCT server) AS servers
FROM traffic
LEFT JOIN zones c ON c.ip = client
LEFT JOIN zones s ON s.ip = server
GROUP BY ALL
