-- The involvements whose person and case exist.
SELECT person_id, unique_key, involvement, recorded_at FROM case_persons
WHERE person_id IN (SELECT person_id FROM person_jobs)
  AND unique_key IN (SELECT unique_key FROM crime_reports)
