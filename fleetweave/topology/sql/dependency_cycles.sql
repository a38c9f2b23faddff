WITH members AS (
    SELECT a.client AS ip, least(a.client, min(a.server)) AS cycle_id, count(*) + 1 AS cycle_size
    FROM distances a
    JOIN distances b ON b.client = a.server AND b.server = a.client
    GROUP BY a.client
), inside AS (
    SELECT c.cycle_id, count(*) AS cycle_links
    FROM links
    JOIN members c ON c.ip = client
    JOIN members s ON s.ip = server AND s.cycle_id = c.cycle_id
    GROUP BY c.cycle_id
)
SELECT ip, cycle_id, cycle_size, cycle_links FROM members JOIN inside USING (cycle_id)
