-- The parent that most reports give each location and beat.
WITH reports AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_reports
), votes(folder, child_id, parent_id) AS (
    SELECT 'rel_Location_IN_Beat', location_id, beat FROM reports
    UNION ALL SELECT 'rel_Location_IN_Ward', location_id, ward FROM reports
    UNION ALL SELECT 'rel_Beat_IN_District', beat::VARCHAR, district FROM reports
)
SELECT folder, child_id, parent_id, count(*) AS n_votes,
       (sum(count(*)) OVER (PARTITION BY folder, child_id))::BIGINT AS n_total
FROM votes WHERE child_id IS NOT NULL AND parent_id IS NOT NULL
GROUP BY folder, child_id, parent_id
QUALIFY row_number() OVER (PARTITION BY folder, child_id ORDER BY count(*) DESC, parent_id) = 1
