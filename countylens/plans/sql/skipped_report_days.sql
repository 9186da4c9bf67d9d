-- Days from 2020-03-22 to the last loaded day that have no daily case file.
WITH days AS (
  SELECT DISTINCT CAST(try_strptime(regexp_extract(source_file, '^(\d{2}-\d{2}-\d{4})\.csv$', 1),
                                    '%m-%d-%Y') AS DATE) AS report_date
  FROM daily_reports
), loaded AS (
  SELECT report_date FROM days WHERE report_date IS NOT NULL
), span AS (
  SELECT CAST(d AS DATE) AS report_date
  FROM (SELECT max(report_date) AS last FROM loaded) AS m,
       generate_series(DATE '2020-03-22', m.last, INTERVAL 1 DAY) AS g(d)
)
SELECT report_date FROM span
WHERE report_date NOT IN (SELECT report_date FROM loaded)
