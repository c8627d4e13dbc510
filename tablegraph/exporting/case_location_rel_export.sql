-- One edge from case to location per report with a key.
WITH reports AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_reports
)
SELECT unique_key AS start_id, location_id AS end_id FROM reports WHERE unique_key IS NOT NULL
