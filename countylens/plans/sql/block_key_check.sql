-- Block ids that are null or repeated, with their rows and distinct rows.
WITH bad AS (
  SELECT geoid, COUNT(*) AS row_count
  FROM census_blocks
  GROUP BY geoid
  HAVING COUNT(*) > 1 OR geoid IS NULL
), distinct_rows AS (
  SELECT geoid, COUNT(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM census_blocks) AS d
  GROUP BY geoid
)
SELECT bad.geoid, bad.row_count, distinct_rows.distinct_rows
FROM bad JOIN distinct_rows ON bad.geoid IS NOT DISTINCT FROM distinct_rows.geoid
