-- The nulls, distinct values and top frequency of each report column.
WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM crime_reports)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
       count(value) AS n_distinct, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS max_repeat,
       n_null = 0 AND max_repeat <= 1 AS is_key
FROM (SELECT column_name FROM (DESCRIBE crime_reports)) LEFT JOIN counts USING (column_name)
GROUP BY column_name
