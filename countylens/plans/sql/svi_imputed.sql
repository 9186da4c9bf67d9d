-- Socioeconomic percentile with the -999 sentinel replaced by two kinds of mean.
SELECT FIPS, RPL_THEME1,
  CASE WHEN RPL_THEME1 = -999 THEN (SELECT avg(RPL_THEME1) FROM svi_scores) ELSE RPL_THEME1 END
    AS svi_socioeconomic,
  CASE WHEN RPL_THEME1 = -999 THEN (SELECT avg(RPL_THEME1) FROM svi_scores WHERE RPL_THEME1 <> -999)
       ELSE RPL_THEME1 END AS svi_socioeconomic_clean
FROM svi_scores
