WITH uses AS (
    SELECT DISTINCT client, port FROM traffic
), baskets AS (
    SELECT count(DISTINCT client) AS n FROM uses
), common AS (
    SELECT *
    FROM uses
    QUALIFY count(*) OVER (PARTITION BY port) >= (SELECT greatest(3, n / 100) FROM baskets)
), pairs AS (
    SELECT client, [a.port, b.port] AS bundle
    FROM common a JOIN common b USING (client)
    WHERE b.port > a.port
), triples AS (
    SELECT client, list_append(pairs.bundle, port) AS bundle
    FROM pairs JOIN common USING (client)
    WHERE port > pairs.bundle[2]
), quadruples AS (
    SELECT client, list_append(triples.bundle, port) AS bundle
    FROM triples JOIN common USING (client)
    WHERE port > triples.bundle[3]
)
SELECT array_to_string(bundle, ',') AS ports, len(bundle) AS n_ports, count(*) AS clients,
       count(*) / (SELECT n FROM baskets) AS support
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY bundle
HAVING count(*) >= (SELECT greatest(3, n / 100) FROM baskets)
