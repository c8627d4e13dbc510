-- The first place of each tag of each exhibit.
SELECT DISTINCT exhibit_id, tag, list_position(tags, tag)::INT AS position
FROM (SELECT exhibit_id, tags, unnest(tags) AS tag FROM exhibits) WHERE tag IS NOT NULL
