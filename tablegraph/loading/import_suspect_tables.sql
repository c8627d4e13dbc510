-- The unfinished and stale tables in the bucket.
WITH files AS (
    SELECT *, parts[1] AS dataset, parts[2] AS folder,
           len(parts) = 3 AND ends_with(path, '.csv') AS is_data,
           len(parts) = 4 AND parts[3] = 'headers' AND ends_with(path, '.csv') AS is_header
    FROM (SELECT *, string_split(path, '/') AS parts FROM bucket_objects)
    WHERE len(parts) > 2 AND regexp_matches(parts[2], '^(node|rel)_')
), tables AS (
    SELECT dataset, folder, max(modified_at) AS last_modified,
           NOT (bool_or(parts[3:] = ['_SUCCESS']) AND bool_or(parts[3:] = ['headers', '_SUCCESS']))
               AS unfinished
    FROM files GROUP BY dataset, folder
)
SELECT *, last_modified < max(last_modified) OVER (PARTITION BY dataset) - INTERVAL 24 HOUR AS stale
FROM tables QUALIFY unfinished OR stale
