-- Every Person, Job and HAS record of the staff table.
(SELECT 'node_Person' AS folder, person_id AS id, NULL::BIGINT AS end_id, name
 FROM person_jobs WHERE person_id IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY name NULLS FIRST) = 1)
UNION ALL
(SELECT 'node_Job', job_id, NULL, job_name FROM person_jobs WHERE job_id IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY job_name NULLS FIRST) = 1)
UNION ALL
SELECT 'rel_Person_HAS_Job', person_id, job_id, NULL
FROM person_jobs WHERE person_id IS NOT NULL AND job_id IS NOT NULL
