WITH RECURSIVE needs AS (
    SELECT DISTINCT c.application, s.application AS needed
    FROM links
    JOIN owners c ON c.ip = client
    JOIN owners s ON s.ip = server AND s.application <> c.application
), walk(application, needed, hops) USING KEY (application, needed) AS (
    SELECT application, needed, 1::BIGINT FROM needs
    UNION ALL
    SELECT DISTINCT walk.application, needs.needed, walk.hops + 1
    FROM walk
    JOIN needs ON needs.application = walk.needed AND needs.needed <> walk.application
    ANTI JOIN recurring.walk known
           ON known.application = walk.application AND known.needed = needs.needed
)
SELECT * FROM walk
