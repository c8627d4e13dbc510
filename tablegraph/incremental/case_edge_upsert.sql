-- The AT edges after the change feed.
WITH reports AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_reports
), last_changes AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_changes
    WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT unique_key AS start_id, location_id AS end_id
FROM reports ANTI JOIN last_changes USING (unique_key) WHERE unique_key IS NOT NULL
UNION ALL
SELECT unique_key, location_id FROM last_changes WHERE op != 'delete'
