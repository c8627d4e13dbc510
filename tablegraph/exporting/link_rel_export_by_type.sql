-- The links with two ends and a usable type, under their folders.
SELECT 'rel_Person_' || link_type || '_Person' AS folder, source_id AS start_id,
       target_id AS end_id, weight, linked_at
FROM person_links
WHERE source_id IS NOT NULL AND target_id IS NOT NULL
  AND regexp_full_match(link_type, '[A-Za-z][A-Za-z0-9_]*')
