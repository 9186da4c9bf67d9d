-- Every county with its counts on the last loaded report day.
WITH r AS (
  SELECT CAST(try_strptime(regexp_extract(source_file, '^(\d{2}-\d{2}-\d{4})\.csv$', 1),
                           '%m-%d-%Y') AS DATE) AS report_date, *
  FROM daily_reports
), latest AS (
  SELECT max(report_date) AS latest_update FROM r
), day AS (
  SELECT FIPS, max(Confirmed) AS confirm, max(Deaths) AS deaths,
         max(Recovered) AS recovered, max(Active) AS active
  FROM r, latest
  WHERE r.report_date = latest.latest_update
  GROUP BY FIPS
)
SELECT c.geoid, c.name, c.st_stusps, latest.latest_update,
       day.confirm, day.deaths, day.recovered, day.active
FROM county_areas AS c CROSS JOIN latest
LEFT JOIN day ON day.FIPS = c.geoid
