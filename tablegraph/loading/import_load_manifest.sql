-- The loader arguments of every valid set in the bucket.
WITH files AS (
    SELECT *, parts[1] AS dataset, parts[2] AS folder,
           len(parts) = 3 AND ends_with(path, '.csv') AS is_data,
           len(parts) = 4 AND parts[3] = 'headers' AND ends_with(path, '.csv') AS is_header
    FROM (SELECT *, string_split(path, '/') AS parts FROM bucket_objects)
    WHERE len(parts) > 2 AND regexp_matches(parts[2], '^(node|rel)_')
), tables AS (
    SELECT dataset, folder, starts_with(folder, 'node_') AS is_node,
           count(*) FILTER (is_header) AS n_headers,
           string_agg(path, ',' ORDER BY is_data, path) FILTER (is_data OR is_header) AS paths
    FROM files GROUP BY dataset, folder
)
SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY is_node DESC, folder))::INT AS position,
       folder,
       if(is_node, '--nodes=', '--relationships=')
           || regexp_replace(folder, '^(node|rel)_', '') || '=' || paths AS argument
FROM tables
WHERE dataset IN (
    SELECT dataset FROM tables GROUP BY dataset HAVING bool_or(is_node) AND bool_and(n_headers = 1))
