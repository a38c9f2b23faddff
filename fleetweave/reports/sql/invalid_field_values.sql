WITH fields AS (
    UNPIVOT (SELECT line_id, host_id, ip_1, port_1, ip_2, port_2 FROM records)
    ON ip_1, port_1, ip_2, port_2 INTO NAME field VALUE written
)
SELECT field, written AS bad_value, count(DISTINCT line_id) AS n_lines,
       count(DISTINCT host_id) AS hosts, min(line_id) AS first_line_id
FROM fields
WHERE NOT CASE
    WHEN field IN ('port_1', 'port_2')
        THEN regexp_full_match(written, '[0-9]{1,5}')
            AND try_cast(written AS INTEGER) BETWEEN 1 AND 65535
    WHEN regexp_full_match(written, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
        THEN list_max(string_split(written, '.')::INTEGER[]) <= 255
    ELSE regexp_full_match(written, '[0-9A-Fa-f:.]+') AND written LIKE '%:%:%'
END
GROUP BY field, written
