-- Census blocks rolled up to metro areas.
SELECT
  geoid_cbsa_id,
  COUNT(*) AS block_rows,
  CAST(SUM(pop2018) AS BIGINT) AS pop2018_sum,
  CAST(SUM(hu2018) AS BIGINT) AS hu2018_sum,
  SUM(area_sqmi) AS total_area_sum,
  CAST(SUM(pop2018) FILTER (WHERE f477_maxaddown_2018dec >= 25 AND f477_maxadup_2018dec >= 3) AS BIGINT)
    AS f477_maxad_downup_2018dec_25_3_popsum,
  COUNT(DISTINCT geoid_co) AS county_count
FROM census_blocks
WHERE geoid_cbsa_id IS NOT NULL
GROUP BY geoid_cbsa_id
