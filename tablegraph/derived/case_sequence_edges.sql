-- Each two consecutive cases of a location.
WITH reports AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_reports
), visits AS (
    SELECT location_id, unique_key, min(date) AS date FROM reports
    WHERE unique_key IS NOT NULL AND reports.date IS NOT NULL GROUP BY ALL
)
SELECT location_id, unique_key AS start_id, lead(unique_key) OVER in_time AS end_id,
       (epoch_us(lead(date) OVER in_time) - epoch_us(date)) // 1000000 AS gap_seconds
FROM visits
WINDOW in_time AS (PARTITION BY location_id ORDER BY date, unique_key)
QUALIFY end_id IS NOT NULL
