-- The case that each exhibit names as exact text.
SELECT exhibit_id, case_ref,
       CASE WHEN case_ref IS NULL THEN 'no_reference'
            WHEN unique_key IS NULL THEN 'dangling' ELSE 'resolved' END AS status,
       unique_key
FROM exhibits LEFT JOIN (SELECT DISTINCT unique_key FROM crime_reports) ON case_ref = unique_key::VARCHAR
