-- The Case nodes after the change feed.
WITH latest AS (
    SELECT unique_key, case_number, date, description, year, updated_on,
           count(*) OVER (PARTITION BY unique_key) AS n_rows
    FROM crime_reports WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY unique_key
        ORDER BY updated_on DESC NULLS LAST, case_number NULLS FIRST, date NULLS FIRST,
                 description NULLS FIRST, year NULLS FIRST) = 1
), last_changes AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_changes
    WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT unique_key, case_number, date, description, year, NULL::BIGINT AS change_id
FROM latest ANTI JOIN last_changes USING (unique_key)
UNION ALL
SELECT unique_key, case_number, date, description, year, change_id
FROM last_changes WHERE op != 'delete'
