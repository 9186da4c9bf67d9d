-- Census blocks rolled up to states (first two characters of the county code).
SELECT
  substr(geoid_co, 1, 2) AS geoid_st,
  CAST(SUM(pop2018) AS BIGINT) AS pop2018_sum,
  CAST(SUM(hu2018) AS BIGINT) AS hu2018_sum,
  SUM(area_sqmi) AS total_area_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_usda_flag = 1) AS BIGINT) AS rural_usda_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_usda_flag = 0) AS BIGINT) AS non_rural_usda_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE f477_maxaddown_2018dec >= 25 AND f477_maxadup_2018dec >= 3) AS BIGINT)
    AS f477_maxad_downup_2018dec_25_3_popsum,
  COUNT(DISTINCT geoid_co) AS county_count
FROM census_blocks
WHERE geoid_co IS NOT NULL
GROUP BY 1
