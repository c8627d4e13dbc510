-- Figures about the cases of each location.
WITH reports AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_reports
), keyed AS (
    FROM reports WHERE unique_key IS NOT NULL
), top_types AS (
    SELECT location_id, primary_type AS top_type FROM keyed WHERE primary_type IS NOT NULL
    GROUP BY location_id, primary_type
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY count(DISTINCT unique_key) DESC, primary_type) = 1
)
SELECT location_id, count(DISTINCT unique_key) AS n_cases,
       count(DISTINCT unique_key) FILTER (arrest) AS n_arrests,
       count(DISTINCT primary_type) AS n_types, min(top_type) AS top_type,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT location_id FROM reports)
LEFT JOIN keyed USING (location_id) LEFT JOIN top_types USING (location_id)
GROUP BY location_id
