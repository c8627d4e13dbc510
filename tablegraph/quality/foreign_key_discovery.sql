-- How far each referring column is contained in each key column.
WITH referring(from_column, ids) AS (
    SELECT 'crime_changes.unique_key', list(unique_key) FROM crime_changes
    UNION ALL SELECT 'case_persons.person_id', list(person_id) FROM case_persons
    UNION ALL SELECT 'case_persons.unique_key', list(unique_key) FROM case_persons
    UNION ALL SELECT 'person_jobs.manager_id', list(manager_id) FROM person_jobs
    UNION ALL SELECT 'person_links.source_id', list(source_id) FROM person_links
    UNION ALL SELECT 'person_links.target_id', list(target_id) FROM person_links
), keys(to_column, ids) AS (
    SELECT 'crime_reports.unique_key', list(unique_key) FROM crime_reports
    UNION ALL SELECT 'exhibits.exhibit_id', list(exhibit_id) FROM exhibits
    UNION ALL SELECT 'person_jobs.person_id', list(person_id) FROM person_jobs
    UNION ALL SELECT 'person_jobs.job_id', list(job_id) FROM person_jobs
), shared AS (
    SELECT from_column, to_column, count(*) AS n
    FROM (SELECT DISTINCT from_column, unnest(ids) AS id FROM referring)
    JOIN (SELECT DISTINCT to_column, unnest(ids) AS id FROM keys) USING (id)
    GROUP BY ALL
)
SELECT from_column, to_column, n_values, n_keys, coalesce(n, 0) AS n_shared,
       n_shared / nullif(n_values, 0) AS containment
FROM (SELECT from_column, coalesce(list_unique(ids), 0)::BIGINT AS n_values FROM referring)
JOIN (SELECT to_column, coalesce(list_unique(ids), 0)::BIGINT AS n_keys FROM keys) ON true
LEFT JOIN shared USING (from_column, to_column)
