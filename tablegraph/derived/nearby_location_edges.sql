-- Each two locations within 100 metres; 0.001 degrees of latitude is more than that.
WITH reports AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_reports
), points AS (
    SELECT DISTINCT location_id, latitude, longitude FROM reports
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND NOT (latitude = 0 AND longitude = 0)
)
SELECT a.location_id AS start_id, b.location_id AS end_id,
       2 * 6371000 * asin(sqrt(least(1,
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
FROM points a JOIN points b ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
WHERE a.location_id < b.location_id AND distance_m <= 100
