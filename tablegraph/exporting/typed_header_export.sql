-- The header field and number of values of each exhibit column.
WITH fields(position, column_name, token) AS (VALUES
    (1, 'exhibit_id', 'ID(Exhibit)'),
    (2, 'case_ref', 'String'),
    (3, 'case_number', 'String'),
    (4, 'note', 'String'),
    (5, 'quantity', 'Int'),
    (6, 'weight_kg', 'Float'),
    (7, 'scan_bytes', 'Long'),
    (8, 'est_value', 'Double'),
    (9, 'sealed', 'string'),
    (10, 'shelf', 'string'),
    (11, 'room', 'string'),
    (12, 'fee', 'string'),
    (13, 'seized_on', 'string'),
    (14, 'logged_at', 'string'),
    (15, 'seal_code', 'string'),
    (16, 'tags', 'string'),
    (17, 'packaging', 'string')
), counts AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM exhibits) ON COLUMNS(*) INTO NAME column_name VALUE n_values
)
SELECT position, column_name, column_name || ':' || token AS header_field,
       token = 'string' AS fallback, n_values
FROM fields JOIN counts USING (column_name)
