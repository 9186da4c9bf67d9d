-- Inventory of forecast archive members.
SELECT release_path,
       CAST(try_strptime(regexp_extract(release_path, '(\d+_\d+_\d+)', 1), '%Y_%m_%d') AS DATE)
         AS release_date,
       COUNT(*) AS row_count,
       COUNT(DISTINCT location_name) AS location_count,
       min(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS first_date,
       max(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS last_date,
       COUNT(*) FILTER (WHERE try_strptime(date, '%Y-%m-%d') IS NULL) AS unreadable_dates
FROM forecast_runs
GROUP BY release_path
