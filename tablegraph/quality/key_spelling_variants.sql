-- The text keys that differ only in case or padding.
WITH spellings AS (
    SELECT column_name, value, count(*) AS n,
           translate(trim(value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS clean_key
    FROM crime_reports UNPIVOT (value FOR column_name IN (primary_type, block, case_number))
    GROUP BY column_name, value
)
SELECT column_name, clean_key, count(*) AS n_spellings, sum(n)::BIGINT AS n_rows,
       first(value ORDER BY n DESC, value) AS preferred
FROM spellings GROUP BY column_name, clean_key HAVING count(*) > 1
