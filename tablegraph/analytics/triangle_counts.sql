-- The triangles and clustering coefficient of each person.
WITH neighbours AS (
    SELECT source_id AS a, target_id AS b FROM person_links WHERE source_id != target_id
    UNION SELECT target_id, source_id FROM person_links WHERE source_id != target_id
), degrees AS (
    SELECT a, count(*) AS degree FROM neighbours GROUP BY a
), triangles AS (
    SELECT [x.a, x.b, y.b] AS corners
    FROM neighbours x JOIN neighbours y ON y.a = x.b JOIN neighbours z ON z.a = x.a AND z.b = y.b
    WHERE x.a < x.b AND y.a < y.b
)
SELECT a AS person_id, degree, count(corner) AS n_triangles,
       if(degree = 1, 0, 2 * n_triangles / (degree * (degree - 1))) AS clustering
FROM degrees LEFT JOIN (SELECT unnest(corners) AS corner FROM triangles) ON corner = a
GROUP BY a, degree
