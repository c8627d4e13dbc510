-- The distinct case types.
SELECT DISTINCT primary_type FROM crime_reports WHERE primary_type IS NOT NULL
