-- Population density percentile (ntile of 100, ties by geoid) and 0..100 rescale.
WITH d AS (
  SELECT c.geoid,
         CAST(p.total_population_2018 AS DOUBLE) / NULLIF(c.land_sqmi, 0) AS pop_density
  FROM county_areas AS c LEFT JOIN county_profiles AS p ON p.geoid = c.geoid
), ranked AS (
  SELECT geoid, NTILE(100) OVER (ORDER BY pop_density, geoid) AS density_pct
  FROM d WHERE pop_density IS NOT NULL
), ext AS (
  SELECT min(pop_density) AS lo, max(pop_density) AS hi FROM d
)
SELECT d.geoid, d.pop_density, ranked.density_pct,
       CAST(CASE WHEN d.pop_density IS NULL THEN NULL
                 WHEN ext.hi = ext.lo THEN 50
                 ELSE trunc((d.pop_density - ext.lo) / (ext.hi - ext.lo) * 100) END AS INTEGER)
         AS density_rescaled
FROM d CROSS JOIN ext LEFT JOIN ranked USING (geoid)
