-- The nodes that no edge touches.
WITH reports AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_reports
), mentions(label, node_id, other_end) AS (
    SELECT 'Location', location_id, unique_key FROM reports
    UNION ALL SELECT 'CaseType', primary_type, unique_key FROM reports
    UNION ALL SELECT 'Person', person_id::VARCHAR, job_id FROM person_jobs
    UNION ALL SELECT 'Job', job_id::VARCHAR, person_id FROM person_jobs
)
SELECT label, node_id FROM mentions WHERE node_id IS NOT NULL GROUP BY ALL HAVING count(other_end) = 0
