-- The location ids that several places share.
WITH reports AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_reports
)
SELECT location_id, count(DISTINCT (block, latitude, longitude)) AS n_places, count(*) AS n_rows
FROM reports GROUP BY location_id HAVING n_places > 1
