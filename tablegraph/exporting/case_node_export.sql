-- The smallest whole report of each case.
SELECT unique_key, case_number, date, description, year
FROM crime_reports WHERE unique_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY unique_key
    ORDER BY case_number NULLS FIRST, date NULLS FIRST, description NULLS FIRST, year NULLS FIRST) = 1
