-- The intervals in which each case held each type.
WITH states AS (
    SELECT unique_key, changed_at, if(op = 'delete', NULL, primary_type) AS held
    FROM crime_changes WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key, changed_at ORDER BY change_id DESC) = 1
), runs AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY unique_key ORDER BY changed_at) AS next_at,
           row_number() OVER (PARTITION BY unique_key ORDER BY changed_at)
               - row_number() OVER (PARTITION BY unique_key, held ORDER BY changed_at) AS run
    FROM states
)
SELECT unique_key, held AS primary_type, min(changed_at) AS valid_from,
       if(bool_or(next_at IS NULL), NULL, max(next_at)) AS valid_to
FROM runs WHERE held IS NOT NULL GROUP BY unique_key, held, run
