WITH RECURSIVE arcs(a, b) AS (
    SELECT client, server FROM links UNION SELECT server, client FROM links
), smallest(ip, component) USING KEY (ip) AS (
    SELECT DISTINCT a, a FROM arcs
    UNION ALL
    SELECT b, min(smallest.component)
    FROM smallest
    JOIN arcs ON a = smallest.ip
    JOIN recurring.smallest known ON known.ip = b AND known.component > smallest.component
    GROUP BY b
)
SELECT ip, component, count(*) OVER (PARTITION BY component) AS component_size FROM smallest
