-- The collision-free key of each place, with its location id.
WITH reports AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_reports
)
SELECT sha256(concat_ws(',',
           coalesce(length(block) || ':' || block, '~'),
           coalesce(length(latitude::VARCHAR) || ':' || latitude, '~'),
           coalesce(length(longitude::VARCHAR) || ':' || longitude, '~'))) AS framed_id,
       location_id, count(*) AS n_rows
FROM reports GROUP BY ALL
