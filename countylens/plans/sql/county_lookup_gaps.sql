-- Counties lacking lookups, with a sentinel, or with zero population or land area.
WITH f AS (
  SELECT c.geoid,
         p.geoid IS NULL AS missing_profile,
         s.FIPS IS NULL AS missing_svi,
         coalesce(s.RPL_THEME1 = -999, false) AS svi_sentinel,
         coalesce(p.total_population_2018 = 0, false) AS zero_population,
         coalesce(c.land_sqmi = 0, true) AS zero_land
  FROM county_areas AS c
  LEFT JOIN county_profiles AS p ON p.geoid = c.geoid
  LEFT JOIN svi_scores AS s ON s.FIPS = c.geoid
)
SELECT * FROM f
WHERE missing_profile OR missing_svi OR svi_sentinel OR zero_population OR zero_land
