-- Blocks and population eligible for the two place-based programmes, per county.
SELECT
  geoid_co,
  COUNT(geoid) FILTER (WHERE nmtc_eligibility = 'Yes') AS nmtc_blcnt,
  COUNT(geoid) FILTER (WHERE oz_eligibility = 'Yes') AS oz_blcnt,
  CAST(SUM(pop2018) FILTER (WHERE nmtc_eligibility = 'Yes') AS BIGINT) AS nmtc_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE oz_eligibility = 'Yes') AS BIGINT) AS oz_pop_sum
FROM census_blocks
WHERE geoid_co IS NOT NULL
GROUP BY geoid_co
