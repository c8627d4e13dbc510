-- Numbers for the locations of the reports, and then for the new ones of the feed.
WITH sightings AS (
    SELECT sha256(concat_ws(',', block, latitude, longitude)) AS location_id, false AS in_feed
    FROM crime_reports
    UNION SELECT sha256(concat_ws(',', block, latitude, longitude)), true
    FROM crime_changes WHERE op != 'delete'
)
SELECT location_id, row_number() OVER (ORDER BY bool_and(in_feed), location_id) - 1 AS node_id,
       bool_and(in_feed) AS is_new
FROM sightings GROUP BY location_id
