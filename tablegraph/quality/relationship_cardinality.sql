-- The repeats, fan-out and fan-in of each relationship type.
WITH reports AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_reports
), edges(rel_type, a, b) AS (
    SELECT 'AT', unique_key, location_id FROM reports
    UNION ALL SELECT 'TYPE', unique_key, primary_type FROM reports
    UNION ALL SELECT 'HAS', person_id, job_id::VARCHAR FROM person_jobs
    UNION ALL SELECT 'INVOLVED_IN', person_id, unique_key::VARCHAR FROM case_persons
), pairs AS (
    SELECT rel_type, a, b, count(*) AS n,
           count(*) OVER (PARTITION BY rel_type, a) AS fan_out,
           count(*) OVER (PARTITION BY rel_type, b) AS fan_in
    FROM edges WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY rel_type, a, b
)
SELECT rel_type, coalesce(sum(n), 0)::BIGINT AS n_edges, count(n) AS n_pairs,
       count(DISTINCT a) AS n_starts, count(DISTINCT b) AS n_ends,
       coalesce(max(fan_out), 0) AS max_out, coalesce(max(fan_in), 0) AS max_in,
       if(max_in > 1, 'N', '1') || ':' || if(max_out > 1, 'N', '1') AS cardinality
FROM unnest(['AT', 'TYPE', 'HAS', 'INVOLVED_IN']) types(rel_type) LEFT JOIN pairs USING (rel_type)
GROUP BY rel_type
