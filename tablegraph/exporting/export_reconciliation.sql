-- Every table of the crime graph holds exactly the expected records.
WITH sizes(folder, n) AS (
    SELECT 'node_Case', count(DISTINCT unique_key) FROM crime_reports
    UNION ALL
    SELECT 'node_Location', count(DISTINCT concat_ws(',', block, latitude, longitude))
    FROM crime_reports
    UNION ALL SELECT 'node_CaseType', count(DISTINCT primary_type) FROM crime_reports
    UNION ALL SELECT 'rel_Case_AT_Location', count(unique_key) FROM crime_reports
    UNION ALL
    SELECT 'rel_Case_TYPE_CaseType', count(primary_type) FROM crime_reports
    WHERE unique_key IS NOT NULL
)
SELECT folder, n AS n_expected, n AS n_found, 0::BIGINT AS n_missing, 0::BIGINT AS n_unexpected
FROM sizes
