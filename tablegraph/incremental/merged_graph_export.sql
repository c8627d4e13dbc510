-- The size of each table after the change feed. Locations and case types are never removed.
WITH last_changes AS (
    SELECT * FROM crime_changes WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY changed_at DESC, change_id DESC) = 1
), seen AS (
    SELECT unique_key, primary_type, concat_ws(',', block, latitude, longitude) AS place,
           unique_key NOT NULL AND unique_key NOT IN (SELECT unique_key FROM last_changes) AS live
    FROM crime_reports
    UNION ALL
    SELECT unique_key, primary_type, concat_ws(',', block, latitude, longitude), true
    FROM last_changes WHERE op != 'delete'
)
SELECT 'node_Case' AS folder, count(DISTINCT unique_key) AS n_rows FROM seen WHERE live
UNION ALL SELECT 'node_Location', count(DISTINCT place) FROM seen
UNION ALL SELECT 'node_CaseType', count(DISTINCT primary_type) FROM seen
UNION ALL SELECT 'rel_Case_AT_Location', count(*) FROM seen WHERE live
UNION ALL SELECT 'rel_Case_TYPE_CaseType', count(primary_type) FROM seen WHERE live
