-- What becomes of the reports in each table of the crime graph.
WITH reports AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_reports
), counts(folder, n_source, n_keyed, n_exported) AS (
    SELECT 'node_Case', count(*), count(unique_key), count(DISTINCT unique_key) FROM reports
    UNION ALL SELECT 'node_Location', count(*), count(*), count(DISTINCT location_id) FROM reports
    UNION ALL SELECT 'node_CaseType', count(*), count(primary_type), count(DISTINCT primary_type)
    FROM reports
    UNION ALL SELECT 'rel_Case_AT_Location', count(*), count(unique_key), count(unique_key)
    FROM reports
    UNION ALL SELECT 'rel_Case_TYPE_CaseType', count(*), count(unique_key || primary_type),
                     count(unique_key || primary_type)
    FROM reports
)
SELECT folder, n_source, n_source - n_keyed AS n_null_key, n_keyed - n_exported AS n_duplicate,
       n_exported
FROM counts
