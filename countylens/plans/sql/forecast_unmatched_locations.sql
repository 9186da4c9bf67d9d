-- Newest-release forecast locations that match no state name.
WITH f AS (
  SELECT *, CAST(try_strptime(regexp_extract(release_path, '(\d+_\d+_\d+)', 1), '%Y_%m_%d') AS DATE)
              AS release_date
  FROM forecast_runs
)
SELECT location_name, COUNT(*) AS row_count
FROM f
WHERE release_date = (SELECT max(release_date) FROM f)
  AND location_name NOT IN (SELECT name FROM state_areas)
GROUP BY location_name
