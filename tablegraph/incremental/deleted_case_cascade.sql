-- The deleted cases, and the locations that lose all their cases.
WITH reports AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_reports
), last_changes AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_changes
    WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY changed_at DESC, change_id DESC) = 1
), deleted AS (
    SELECT unique_key FROM last_changes
    WHERE op = 'delete' AND unique_key IN (SELECT unique_key FROM reports)
), ends AS (
    SELECT unique_key FROM reports
    UNION ALL SELECT unique_key FROM case_persons WHERE person_id IS NOT NULL
)
SELECT 'Case' AS label, unique_key::VARCHAR AS node_id, count(*) AS n_edges
FROM ends WHERE unique_key IN (FROM deleted) GROUP BY ALL
UNION ALL
SELECT 'Location', location_id, count(*) FROM reports WHERE unique_key IS NOT NULL
GROUP BY location_id HAVING bool_and(unique_key IN (FROM deleted))
