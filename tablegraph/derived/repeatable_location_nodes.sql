-- The smallest whole report of each location.
WITH reports AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_reports
)
SELECT location_id, block, latitude, longitude, beat, district, ward FROM reports
QUALIFY row_number() OVER (
    PARTITION BY location_id
    ORDER BY block NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
             beat NULLS FIRST, district NULLS FIRST, ward NULLS FIRST) = 1
