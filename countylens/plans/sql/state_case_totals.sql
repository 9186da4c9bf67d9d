-- Confirmed cases per state on the last loaded report day.
WITH r AS (
  SELECT CAST(try_strptime(regexp_extract(source_file, '^(\d{2}-\d{2}-\d{4})\.csv$', 1),
                           '%m-%d-%Y') AS DATE) AS report_date, *
  FROM daily_reports
), day AS (
  SELECT FIPS, max(Confirmed) AS confirm
  FROM r
  WHERE r.report_date = (SELECT max(report_date) FROM r)
  GROUP BY FIPS
)
SELECT c.st_stusps, CAST(SUM(day.confirm) AS BIGINT) AS st_confirm
FROM county_areas AS c LEFT JOIN day ON day.FIPS = c.geoid
GROUP BY c.st_stusps
