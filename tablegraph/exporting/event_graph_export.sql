-- Each visit with its number of events.
SELECT sha256(concat_ws(',', user_id, ts::DATE)) AS visit_id, user_id, ts::DATE AS visit_day,
       count(*) AS n_edges
FROM events GROUP BY ALL
