-- Blocks carrying hospital and research-centre records, per county.
SELECT
  geoid_co,
  COUNT(hosp__record_count) AS hosp__record_count,
  COUNT(hosp__open_all) FILTER (WHERE hosp__open_all > 0) AS hosp__open_all_blcnt,
  COUNT(hosp__open_acute) FILTER (WHERE hosp__open_acute > 0) AS hosp__open_acute_blcnt,
  COUNT(hosp__open_cah) FILTER (WHERE hosp__open_cah > 0) AS hosp__open_cah_blcnt,
  COUNT(hosp__closed_all) FILTER (WHERE hosp__closed_all > 0) AS hosp__closed_all_blcnt,
  COUNT(hosp__closed_acute) FILTER (WHERE hosp__closed_acute > 0) AS hosp__closed_acute_blcnt,
  COUNT(hosp__closed_cah) FILTER (WHERE hosp__closed_cah > 0) AS hosp__closed_cah_blcnt,
  COUNT(ffrdc__record_count) AS ffrdc__record_count,
  COUNT(ffrdc__current) FILTER (WHERE ffrdc__current > 0) AS ffrdc__current_blcnt,
  COUNT(ffrdc__past) FILTER (WHERE ffrdc__past > 0) AS ffrdc__past_blcnt
FROM census_blocks
WHERE geoid_co IS NOT NULL
GROUP BY geoid_co
