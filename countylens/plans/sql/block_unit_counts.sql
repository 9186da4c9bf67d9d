-- Distinct geographic units per county.
SELECT
  geoid_co,
  COUNT(DISTINCT geoid) AS bl_count,
  COUNT(DISTINCT geoid_bg) AS bg_count,
  COUNT(DISTINCT geoid_co) AS co_count,
  COUNT(DISTINCT geoid_tr) AS tr_count,
  COUNT(DISTINCT geoid_cs) AS cs_count,
  COUNT(DISTINCT geoid_pl) AS pl_count,
  COUNT(DISTINCT geoid_zc) AS zc_count,
  COUNT(DISTINCT geoid_cd) AS cd_count,
  COUNT(DISTINCT geoid_cbsa_id) AS cbsa_count
FROM census_blocks
WHERE geoid_co IS NOT NULL
GROUP BY geoid_co
