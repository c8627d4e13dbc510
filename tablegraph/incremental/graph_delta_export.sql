-- The nodes and edges that the change feed adds or removes.
WITH reports AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_reports
), last_changes AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_changes
    WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY changed_at DESC, change_id DESC) = 1
), versions(is_new, case_id, location_id, primary_type) AS (
    SELECT false, unique_key::VARCHAR, location_id, primary_type FROM reports
    UNION ALL SELECT true, unique_key::VARCHAR, location_id, primary_type
    FROM reports ANTI JOIN last_changes USING (unique_key)
    UNION ALL SELECT true, unique_key::VARCHAR, location_id, primary_type
    FROM last_changes WHERE op != 'delete'
), elements(is_new, element, id, end_id) AS (
    SELECT is_new, 'Case', case_id, NULL FROM versions
    UNION SELECT is_new, 'Location', location_id, NULL FROM versions
    UNION SELECT is_new, 'CaseType', primary_type, NULL FROM versions
    UNION SELECT is_new, 'AT', case_id, location_id FROM versions
    UNION SELECT is_new, 'TYPE', case_id, primary_type FROM versions WHERE primary_type IS NOT NULL
)
SELECT element, id, end_id, if(bool_or(is_new), 'added', 'removed') AS action
FROM elements WHERE id IS NOT NULL GROUP BY element, id, end_id HAVING count(*) = 1
