SELECT a.client AS ip_a, a.server AS ip_b, a.label AS label_ab, b.label AS label_ba
FROM links a
JOIN links b ON b.client = a.server AND b.server = a.client
WHERE a.client < a.server
