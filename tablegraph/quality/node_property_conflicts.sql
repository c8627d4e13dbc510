-- The properties on which the reports of one node disagree.
WITH reports AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_reports
), texts AS (
    SELECT COLUMNS(*)::VARCHAR FROM reports
), cells AS (
    SELECT 'Case' AS label, unique_key AS node_id, property, value
    FROM texts UNPIVOT INCLUDE NULLS (value FOR property IN (case_number, date, description, year))
    UNION
    SELECT 'Location', location_id, property, value
    FROM texts UNPIVOT INCLUDE NULLS (
        value FOR property IN (block, latitude, longitude, beat, district, ward))
)
SELECT label, node_id, property, count(*) AS n_values, bool_or(value IS NULL) AS has_null
FROM cells WHERE node_id IS NOT NULL GROUP BY label, node_id, property HAVING count(*) > 1
