-- Blocks holding colleges of each level, and their land area, per county.
SELECT
  geoid_co,
  COUNT(geoid) FILTER (WHERE highed__record_count > 0) AS highed__blcnt,
  COUNT(geoid) FILTER (WHERE highed__lvl_4yr_equivalent > 0) AS highed__lvl_4yr_equivalent_blcnt,
  COUNT(geoid) FILTER (WHERE highed__lvl_2yr_equivalent > 0) AS highed__lvl_2yr_equivalent_blcnt,
  COUNT(geoid) FILTER (WHERE highed__lvl_less_than_2yr > 0) AS highed__lvl_less_than_2yr_blcnt,
  COUNT(geoid) FILTER (WHERE highed__lvl_4yr_500up > 0) AS highed__lvl_4yr_500up_blcnt,
  COUNT(geoid) FILTER (WHERE highed__lvl_4yr_1000up > 0) AS highed__lvl_4yr_1000up_blcnt,
  COUNT(geoid) FILTER (WHERE highed__lvl_4yr_2000up > 0) AS highed__lvl_4yr_2000up_blcnt,
  COUNT(geoid) FILTER (WHERE highed__lvl_4yr_5000up > 0) AS highed__lvl_4yr_5000up_blcnt,
  SUM(area_sqmi) FILTER (WHERE highed__lvl_4yr_equivalent >= 1) AS highed__lvl_4yr_equivalent_sum_area,
  SUM(area_sqmi) FILTER (WHERE highed__lvl_2yr_equivalent >= 1) AS highed__lvl_2yr_equivalent_sum_area,
  SUM(area_sqmi) FILTER (WHERE highed__lvl_less_than_2yr >= 1) AS highed__lvl_less_than_2yr_sum_area,
  SUM(area_sqmi) FILTER (WHERE highed__lvl_4yr_500up >= 1) AS highed__lvl_4yr_500up_sum_area,
  SUM(area_sqmi) FILTER (WHERE highed__lvl_4yr_1000up >= 1) AS highed__lvl_4yr_1000up_sum_area,
  SUM(area_sqmi) FILTER (WHERE highed__lvl_4yr_2000up >= 1) AS highed__lvl_4yr_2000up_sum_area,
  SUM(area_sqmi) FILTER (WHERE highed__lvl_4yr_5000up >= 1) AS highed__lvl_4yr_5000up_sum_area
FROM census_blocks
WHERE geoid_co IS NOT NULL
GROUP BY geoid_co
