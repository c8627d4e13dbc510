-- The edges, cases and locations of each case type.
WITH reports AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_reports
), reach AS (
    SELECT typed.primary_type, count(DISTINCT placed.location_id) AS n_locations
    FROM (SELECT DISTINCT unique_key, primary_type FROM reports) typed
    JOIN (SELECT DISTINCT unique_key, location_id FROM reports) placed USING (unique_key)
    GROUP BY ALL
)
SELECT primary_type, count(unique_key) AS n_edges, count(DISTINCT unique_key) AS n_cases,
       coalesce(max(n_locations), 0) AS n_locations
FROM reports LEFT JOIN reach USING (primary_type)
WHERE primary_type IS NOT NULL GROUP BY primary_type
