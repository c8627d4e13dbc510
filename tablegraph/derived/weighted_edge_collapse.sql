-- One weighted edge per direction, pair and type.
SELECT source_id, target_id, link_type, count(*) AS n_links, sum(weight)::BIGINT AS total_weight,
       min(linked_at) AS first_at, max(linked_at) AS last_at
FROM (SELECT DISTINCT * FROM person_links)
WHERE source_id IS NOT NULL AND target_id IS NOT NULL GROUP BY ALL
