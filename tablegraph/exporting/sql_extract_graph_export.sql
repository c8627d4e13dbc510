-- One edge per customer and part bought.
SELECT o_custkey AS start_id, l_partkey AS end_id, count(*) AS n_lines,
       min(o_orderdate) AS first_ordered, max(o_orderdate) AS last_ordered
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL
GROUP BY ALL
