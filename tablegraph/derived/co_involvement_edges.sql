-- Each two persons with a case in common.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY unique_key) AS k
    FROM (SELECT DISTINCT person_id, unique_key FROM case_persons)
    WHERE person_id IS NOT NULL AND unique_key IS NOT NULL
)
SELECT a.person_id AS start_id, b.person_id AS end_id, count(*) AS n_cases,
       sum(1 / (a.k - 1)) AS strength
FROM members a JOIN members b ON a.unique_key = b.unique_key AND a.person_id < b.person_id
GROUP BY ALL
