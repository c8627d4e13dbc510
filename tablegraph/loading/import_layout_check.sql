-- The layout faults of every set in the bucket.
WITH files AS (
    SELECT *, parts[1] AS dataset, parts[2] AS folder,
           len(parts) = 3 AND ends_with(path, '.csv') AS is_data,
           len(parts) = 4 AND parts[3] = 'headers' AND ends_with(path, '.csv') AS is_header
    FROM (SELECT *, string_split(path, '/') AS parts FROM bucket_objects)
    WHERE len(parts) > 2 AND regexp_matches(parts[2], '^(node|rel)_')
)
SELECT dataset, folder,
       if(count(*) FILTER (is_header) = 0, 'missing_header', 'multiple_headers') AS problem
FROM files GROUP BY dataset, folder HAVING count(*) FILTER (is_header) != 1
UNION ALL
SELECT DISTINCT split_part(path, '/', 1), '.', 'no_node_tables' FROM bucket_objects
WHERE contains(path, '/')
  AND split_part(path, '/', 1) NOT IN (SELECT dataset FROM files WHERE starts_with(folder, 'node_'))
