-- Every person id that any table mentions.
WITH mentions(person_id, name, placeholder, source) AS (
    SELECT person_id, name, false, 'person_jobs' FROM person_jobs
    UNION SELECT manager_id, NULL, true, 'person_jobs' FROM person_jobs
    UNION SELECT source_id, NULL, true, 'person_links' FROM person_links
    UNION SELECT target_id, NULL, true, 'person_links' FROM person_links
    UNION SELECT person_id, NULL, true, 'case_persons' FROM case_persons
)
SELECT person_id, min(name) AS name, bool_and(placeholder) AS placeholder,
       list_sort(list(DISTINCT source)) AS sources
FROM mentions WHERE person_id IS NOT NULL GROUP BY person_id
