-- Each two case types with a location in common.
WITH reports AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_reports
), occurrences AS (
    SELECT *, count(*) OVER (PARTITION BY primary_type) AS spread
    FROM (SELECT DISTINCT location_id, primary_type FROM reports WHERE unique_key IS NOT NULL)
)
SELECT a.primary_type AS type_a, b.primary_type AS type_b, count(*) AS n_locations,
       count(*) / (max(a.spread) + max(b.spread) - count(*)) AS jaccard
FROM occurrences a
JOIN occurrences b ON a.location_id = b.location_id AND a.primary_type < b.primary_type
GROUP BY a.primary_type, b.primary_type
