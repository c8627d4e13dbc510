-- Each table's loader option, its number of records, and whether a value holds a line break.
WITH reports AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_reports
), records(position, folder, texts) AS (
    SELECT 1, 'node_Case', concat(case_number, description)
    FROM reports WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY case_number NULLS FIRST,
        date NULLS FIRST, description NULLS FIRST, year NULLS FIRST) = 1
    UNION ALL
    SELECT 2, 'node_Location', concat(block)
    FROM reports
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY block NULLS FIRST) = 1
    UNION ALL
    SELECT DISTINCT 3, 'node_CaseType', primary_type FROM reports WHERE primary_type IS NOT NULL
    UNION ALL
    SELECT 4, 'rel_Case_AT_Location', '' FROM reports WHERE unique_key IS NOT NULL
    UNION ALL
    SELECT 5, 'rel_Case_TYPE_CaseType', primary_type
    FROM reports WHERE unique_key IS NOT NULL AND primary_type IS NOT NULL
), tables(position, folder, option) AS (
    VALUES (1, 'node_Case', '--nodes=Case'), (2, 'node_Location', '--nodes=Location'),
           (3, 'node_CaseType', '--nodes=CaseType'),
           (4, 'rel_Case_AT_Location', '--relationships=Case_AT_Location'),
           (5, 'rel_Case_TYPE_CaseType', '--relationships=Case_TYPE_CaseType')
)
SELECT position, folder, option, count(texts) AS n_rows,
       coalesce(bool_or(regexp_matches(texts, '[\r\n]')), false) AS multiline
FROM tables LEFT JOIN records USING (position, folder)
GROUP BY ALL
