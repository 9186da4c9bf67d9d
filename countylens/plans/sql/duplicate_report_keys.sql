-- County codes appearing more than once in one day's case file.
WITH r AS (
  SELECT CAST(try_strptime(regexp_extract(source_file, '^(\d{2}-\d{2}-\d{4})\.csv$', 1),
                           '%m-%d-%Y') AS DATE) AS report_date, FIPS, Confirmed
  FROM daily_reports
)
SELECT report_date, FIPS AS fips, COUNT(*) AS row_count, COUNT(DISTINCT Confirmed) AS distinct_confirmed
FROM r
WHERE report_date IS NOT NULL AND FIPS IS NOT NULL
GROUP BY report_date, FIPS
HAVING COUNT(*) > 1
