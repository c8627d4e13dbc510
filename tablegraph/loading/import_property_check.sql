-- The empty and invalid values of each header field.
WITH headers AS (
    SELECT split_part(path, '/', 1) AS folder, string_split(line, ',') AS names,
           list_transform(names, lambda n: regexp_extract(n, ':([^(]*)', 1)) AS tokens,
           list_transform(names, lambda n: regexp_extract(n, '\((.*)\)', 1)) AS spaces
    FROM import_headers WHERE regexp_full_match(path, '(node|rel)_[^/]*/headers/[^/]*\.csv')
), lines AS (
    SELECT path, line_no, line, headers.*,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS fields,
           fields[list_position(tokens, 'ID')] AS id,
           fields[list_position(tokens, 'START_ID')] AS start_id,
           fields[list_position(tokens, 'END_ID')] AS end_id,
           spaces[list_position(tokens, 'ID')] AS id_space,
           spaces[list_position(tokens, 'START_ID')] AS start_label,
           spaces[list_position(tokens, 'END_ID')] AS end_label,
           CASE WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'quoting'
                WHEN len(fields) != len(names) THEN 'field_count'
                WHEN id = '' OR start_id = '' OR end_id = '' THEN 'empty_id' END AS reason
    FROM import_lines JOIN headers ON folder = split_part(path, '/', 1)
    WHERE regexp_full_match(path, '[^/]*/[^/]*\.csv')
), declared AS (
    SELECT folder, generate_subscripts(names, 1)::INT AS position, unnest(names) AS field,
           nullif(unnest(tokens), '') AS field_type
    FROM headers
), cells AS (
    SELECT folder, generate_subscripts(fields, 1) AS position, unnest(fields) AS value
    FROM lines WHERE reason IS NULL
)
SELECT folder, position, field, field_type, count(*) FILTER (value = '') AS n_empty,
       count(*) FILTER (value != '' AND NOT CASE
           WHEN field_type = 'Int'
               THEN regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS INT) IS NOT NULL
           WHEN field_type = 'Long'
               THEN regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL
           WHEN field_type IN ('Float', 'Double')
               THEN regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           ELSE true END) AS n_invalid
FROM declared LEFT JOIN cells USING (folder, position)
GROUP BY folder, position, field, field_type
