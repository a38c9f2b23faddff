-- The stored relationships from a client address to another address that serves it.
SELECT left(src_name, -2) AS client, left(dst_name, -2) AS server, rel_type AS label
FROM stored_relationships
WHERE ends_with(src_name, '_s')
  AND ends_with(dst_name, '_d')
  AND left(src_name, -2) <> left(dst_name, -2)
