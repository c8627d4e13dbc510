-- The involvements with an unknown person or case.
SELECT person_id, unique_key, involvement,
       NOT EXISTS (FROM person_jobs p WHERE p.person_id = c.person_id) AS start_missing,
       NOT EXISTS (FROM crime_reports r WHERE r.unique_key = c.unique_key) AS end_missing
FROM case_persons c
WHERE person_id IS NOT NULL AND unique_key IS NOT NULL AND (start_missing OR end_missing)
