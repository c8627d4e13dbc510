-- The most recently filed report of each case.
WITH latest AS (
    SELECT unique_key, case_number, date, description, year, updated_on,
           count(*) OVER (PARTITION BY unique_key) AS n_rows
    FROM crime_reports WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY unique_key
        ORDER BY updated_on DESC NULLS LAST, case_number NULLS FIRST, date NULLS FIRST,
                 description NULLS FIRST, year NULLS FIRST) = 1
)
FROM latest
