-- The nodes around the cases of 2023, with their numbers of edges.
WITH reports AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_reports
), chosen AS (
    SELECT unique_key FROM reports WHERE year(date) = 2023
), placed AS (
    FROM reports WHERE unique_key IN (FROM chosen)
), involved AS (
    FROM case_persons
    WHERE unique_key IN (FROM chosen) AND person_id IN (SELECT person_id FROM person_jobs)
), ends(label, node_id) AS (
    SELECT 'Case', unique_key::VARCHAR FROM placed
    UNION ALL SELECT 'Location', location_id FROM placed
    UNION ALL SELECT 'Case', unique_key::VARCHAR FROM involved
    UNION ALL SELECT 'Person', person_id::VARCHAR FROM involved
)
SELECT label, node_id, count(*) AS n_edges FROM ends GROUP BY ALL
