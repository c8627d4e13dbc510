-- The cases that the file number of each exhibit points to.
WITH cases AS (
    SELECT unique_key AS candidate,
           translate(trim(case_number, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS number
    FROM crime_reports
), items AS (
    SELECT exhibit_id,
           translate(trim(case_number, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS number
    FROM exhibits
)
SELECT exhibit_id, count(DISTINCT candidate) AS n_candidates,
       CASE n_candidates WHEN 0 THEN 'unmatched' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS status,
       if(n_candidates = 1, min(candidate), NULL) AS unique_key
FROM items LEFT JOIN cases ON cases.number = nullif(items.number, '')
GROUP BY exhibit_id
