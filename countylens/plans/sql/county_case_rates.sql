-- Confirmed share of population and deaths share of confirmed, last report day.
WITH r AS (
  SELECT CAST(try_strptime(regexp_extract(source_file, '^(\d{2}-\d{2}-\d{4})\.csv$', 1),
                           '%m-%d-%Y') AS DATE) AS report_date, *
  FROM daily_reports
), day AS (
  SELECT FIPS, max(Confirmed) AS confirm, max(Deaths) AS deaths
  FROM r
  WHERE r.report_date = (SELECT max(report_date) FROM r)
  GROUP BY FIPS
)
SELECT c.geoid, day.confirm, day.deaths, p.total_population_2018,
       CAST(day.confirm AS DOUBLE) / NULLIF(p.total_population_2018, 0) * 100 AS confirm_pct,
       CAST(day.deaths AS DOUBLE) / NULLIF(day.confirm, 0) * 100 AS death_pct
FROM county_areas AS c
LEFT JOIN day ON day.FIPS = c.geoid
LEFT JOIN county_profiles AS p ON p.geoid = c.geoid
