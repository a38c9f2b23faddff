SELECT src_name, dst_name, coalesce(label, s.rel_type) AS rel_type, s.rel_type AS old_type,
       CASE WHEN s.rel_type IS NULL THEN 'inserted'
            WHEN label IS NULL THEN 'kept'
            WHEN label = s.rel_type THEN 'same'
            ELSE 'changed' END AS outcome
FROM stored_relationships s
FULL JOIN log_edges USING (src_name, dst_name)
