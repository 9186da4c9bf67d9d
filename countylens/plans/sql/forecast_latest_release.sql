-- The newest forecast release date and the (smallest) archive member having it.
WITH p AS (
  SELECT DISTINCT release_path,
         CAST(try_strptime(regexp_extract(release_path, '(\d+_\d+_\d+)', 1), '%Y_%m_%d') AS DATE)
           AS release_date
  FROM forecast_runs
)
SELECT release_date, min(release_path) AS release_path
FROM p
WHERE release_date = (SELECT max(release_date) FROM p)
GROUP BY release_date
