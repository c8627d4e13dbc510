-- Each two persons whose neighbour sets overlap by half or more.
WITH neighbours AS (
    SELECT source_id AS a, target_id AS b FROM person_links WHERE source_id != target_id
    UNION SELECT target_id, source_id FROM person_links WHERE source_id != target_id
), degrees AS (
    SELECT a, count(*) AS degree FROM neighbours GROUP BY a
), eligible AS (
    FROM neighbours JOIN degrees USING (a) WHERE degree >= 3
)
SELECT x.a AS start_id, y.a AS end_id, count(*) AS n_common,
       count(*) / (x.degree + y.degree - count(*)) AS jaccard
FROM eligible x JOIN eligible y ON x.b = y.b AND x.a < y.a
GROUP BY x.a, y.a, x.degree, y.degree HAVING jaccard >= 0.5
