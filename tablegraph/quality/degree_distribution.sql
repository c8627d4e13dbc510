-- The number of persons with each in- and out-degree.
WITH persons AS (
    SELECT DISTINCT person_id FROM person_jobs WHERE person_id IS NOT NULL
), links AS (
    FROM person_links WHERE source_id IN (FROM persons) AND target_id IN (FROM persons)
), degrees AS (
    SELECT 'out' AS direction, person_id, count(source_id) AS degree
    FROM persons LEFT JOIN links ON source_id = person_id GROUP BY ALL
    UNION ALL
    SELECT 'in', person_id, count(target_id)
    FROM persons LEFT JOIN links ON target_id = person_id GROUP BY ALL
)
SELECT direction, degree, count(*) AS n_nodes, min(person_id) AS example_id FROM degrees GROUP BY ALL
