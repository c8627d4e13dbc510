-- The links among the quarter of the persons that a hash picks.
WITH sampled AS (SELECT person_id FROM person_jobs WHERE sha256(person_id::VARCHAR) < '4')
SELECT link_id, source_id, target_id FROM person_links
WHERE source_id IN (FROM sampled) AND target_id IN (FROM sampled)
