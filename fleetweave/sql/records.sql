-- The six fields of each line that holds a record. DuckDB's \S would also match a vertical tab.
SELECT line_id, run_time, host_id, collected_at, fields.*
FROM (
    SELECT *, regexp_extract(
        replace(line, chr(11), ' '),
        '(\S+),(\S+),(\S+),(\S+),(\S+),(\S+)',
        ['hostname', 'ip_1', 'port_1', 'ip_2', 'port_2', 'process']
    ) AS fields
    FROM socket_lines
)
WHERE fields.hostname <> ''
