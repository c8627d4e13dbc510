-- Consecutive numbers for all cases, jobs and persons.
SELECT *, row_number() OVER (ORDER BY label, node_key) - 1 AS node_id
FROM (
    SELECT 'Case' AS label, unique_key AS node_key FROM crime_reports
    UNION SELECT 'Job', job_id FROM person_jobs
    UNION SELECT 'Person', person_id FROM person_jobs
)
WHERE node_key IS NOT NULL
