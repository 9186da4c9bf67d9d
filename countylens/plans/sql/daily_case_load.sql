-- County-day maxima of the four counts, for exact county code matches.
WITH r AS (
  SELECT CAST(try_strptime(regexp_extract(source_file, '^(\d{2}-\d{2}-\d{4})\.csv$', 1),
                           '%m-%d-%Y') AS DATE) AS report_date, *
  FROM daily_reports
)
SELECT c.geoid, r.report_date,
       max(r.Confirmed) AS confirmed, max(r.Deaths) AS deaths,
       max(r.Recovered) AS recovered, max(r.Active) AS active
FROM r JOIN county_areas AS c ON r.FIPS = c.geoid
WHERE r.report_date IS NOT NULL
GROUP BY c.geoid, r.report_date
