WITH paths AS (
    SELECT a.client, a.server AS via, b.server
    FROM links a
    JOIN links b ON b.client = a.server AND b.server <> a.client
    ANTI JOIN links d ON d.client = a.client AND d.server = b.server
), main AS (
    SELECT server, via AS main_via
    FROM paths
    GROUP BY server, via
    QUALIFY row_number() OVER (PARTITION BY server ORDER BY count(*) DESC, via) = 1
)
SELECT server, direct, coalesce(dependents, 0) AS indirect, main_via
FROM (SELECT server, count(*) AS direct FROM links GROUP BY server)
LEFT JOIN (SELECT server, count(DISTINCT client) AS dependents FROM paths GROUP BY server)
    USING (server)
LEFT JOIN main USING (server)
