-- Total, 25/3 broadband and rural/non-rural population per county.
SELECT
  geoid_co,
  CAST(SUM(pop2018) AS BIGINT) AS pop2018_sum,
  CAST(SUM(pop2018) FILTER (WHERE f477_maxaddown_2018dec >= 25 AND f477_maxadup_2018dec >= 3) AS BIGINT)
    AS f477_maxad_downup_2018dec_25_3_popsum,
  CAST(SUM(pop2018) FILTER (WHERE rural_cmsrhc_flag = 1) AS BIGINT) AS rural_cms_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_cmsrhc_flag = 0) AS BIGINT) AS non_rural_cms_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_eda_flag = 1) AS BIGINT) AS rural_eda_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_eda_flag = 0) AS BIGINT) AS non_rural_eda_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_lisc = 'Rural LISC Service Area') AS BIGINT) AS rural_lisc_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_lisc = 'Not Rural LISC Service Area') AS BIGINT) AS non_rural_lisc_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_fhfa_flag = 1) AS BIGINT) AS rural_fhfa_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_fhfa_flag = 0) AS BIGINT) AS non_rural_fhfa_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_forhp_flag = 1) AS BIGINT) AS rural_forhp_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_forhp_flag = 0) AS BIGINT) AS non_rural_forhp_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_far_flag = 1) AS BIGINT) AS rural_far_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_far_flag = 0) AS BIGINT) AS non_rural_far_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_cbsa_flag = 1) AS BIGINT) AS rural_cbsa_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_cbsa_flag = 0) AS BIGINT) AS non_rural_cbsa_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_msa_flag = 1) AS BIGINT) AS rural_msa_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_msa_flag = 0) AS BIGINT) AS non_rural_msa_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_uc_flag = 1) AS BIGINT) AS rural_uc_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_uc_flag = 0) AS BIGINT) AS non_rural_uc_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_rucc_flag = 1) AS BIGINT) AS rural_rucc_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_rucc_flag = 0) AS BIGINT) AS non_rural_rucc_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_uic_flag = 1) AS BIGINT) AS rural_uic_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_uic_flag = 0) AS BIGINT) AS non_rural_uic_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_ruca_flag = 1) AS BIGINT) AS rural_ruca_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_ruca_flag = 0) AS BIGINT) AS non_rural_ruca_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_usda_flag = 1) AS BIGINT) AS rural_usda_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_usda_flag = 0) AS BIGINT) AS non_rural_usda_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_ur10_flag = 1) AS BIGINT) AS rural_ur10_pop_sum,
  CAST(SUM(pop2018) FILTER (WHERE rural_ur10_flag = 0) AS BIGINT) AS non_rural_ur10_pop_sum
FROM census_blocks
WHERE geoid_co IS NOT NULL
GROUP BY geoid_co
