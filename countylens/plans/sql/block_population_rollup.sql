-- Yearly housing units, population and households summed per county.
SELECT
  geoid_co,
  CAST(SUM(hu2010) AS BIGINT) AS hu2010_sum,
  CAST(SUM(hu2011) AS BIGINT) AS hu2011_sum,
  CAST(SUM(hu2012) AS BIGINT) AS hu2012_sum,
  CAST(SUM(hu2013) AS BIGINT) AS hu2013_sum,
  CAST(SUM(hu2014) AS BIGINT) AS hu2014_sum,
  CAST(SUM(hu2015) AS BIGINT) AS hu2015_sum,
  CAST(SUM(hu2016) AS BIGINT) AS hu2016_sum,
  CAST(SUM(hu2017) AS BIGINT) AS hu2017_sum,
  CAST(SUM(hu2018) AS BIGINT) AS hu2018_sum,
  CAST(SUM(pop2010) AS BIGINT) AS pop2010_sum,
  CAST(SUM(pop2011) AS BIGINT) AS pop2011_sum,
  CAST(SUM(pop2012) AS BIGINT) AS pop2012_sum,
  CAST(SUM(pop2013) AS BIGINT) AS pop2013_sum,
  CAST(SUM(pop2014) AS BIGINT) AS pop2014_sum,
  CAST(SUM(pop2015) AS BIGINT) AS pop2015_sum,
  CAST(SUM(pop2016) AS BIGINT) AS pop2016_sum,
  CAST(SUM(pop2017) AS BIGINT) AS pop2017_sum,
  CAST(SUM(pop2018) AS BIGINT) AS pop2018_sum,
  CAST(SUM(hh2010) AS BIGINT) AS hh2010_sum,
  CAST(SUM(hh2011) AS BIGINT) AS hh2011_sum,
  CAST(SUM(hh2012) AS BIGINT) AS hh2012_sum,
  CAST(SUM(hh2013) AS BIGINT) AS hh2013_sum,
  CAST(SUM(hh2014) AS BIGINT) AS hh2014_sum,
  CAST(SUM(hh2015) AS BIGINT) AS hh2015_sum,
  CAST(SUM(hh2016) AS BIGINT) AS hh2016_sum,
  CAST(SUM(hh2017) AS BIGINT) AS hh2017_sum,
  CAST(SUM(hh2018) AS BIGINT) AS hh2018_sum
FROM census_blocks
WHERE geoid_co IS NOT NULL
GROUP BY geoid_co
