-- The table folders of every set in the bucket.
WITH files AS (
    SELECT *, parts[1] AS dataset, parts[2] AS folder,
           len(parts) = 3 AND ends_with(path, '.csv') AS is_data,
           len(parts) = 4 AND parts[3] = 'headers' AND ends_with(path, '.csv') AS is_header
    FROM (SELECT *, string_split(path, '/') AS parts FROM bucket_objects)
    WHERE len(parts) > 2 AND regexp_matches(parts[2], '^(node|rel)_')
)
SELECT dataset, folder, split_part(folder, '_', 1) AS kind,
       regexp_replace(folder, '^(node|rel)_', '') AS name,
       count(*) FILTER (is_data) AS n_data_files, count(*) FILTER (is_header) AS n_header_files,
       coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS data_bytes
FROM files GROUP BY ALL
