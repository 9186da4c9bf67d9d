"""Census blocks rolled up to counties, metro areas and states.

The county rollup is one wide ``GROUP BY geoid_co`` of about 250 aggregates
over the block table, generated from the specification below rather than
written out by hand. Plain and filtered sums, counts, minima and maxima share
one aggregate: Spark aggregates partially inside each scan task, so only one
small row per county and task crosses the shuffle, and a county holding a
large share of the blocks costs no more than any other. The nine distinct
counts are computed apart on a narrow projection (see
:func:`countylens.operators.aggregates.distinct_counts`) and joined back on
the county key, because distinct counts inside the wide aggregate would copy
every wide row nine times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.operators import aggregates as A
from countylens.session import output_path
from countylens.sources.sinks import key_violations, publish_table
from countylens.sources.tables import scan_table

COUNTY_KEY = "geoid_co"
# Catalog name of the published county rollup.
ROLLUP_TABLE = "county_block_rollup"
YEARS = list(range(2010, 2019))

# Yearly measures: housing units, population and households.
YEARLY_MEASURES = ["hu", "pop", "hh"]

# Geographic ids counted per county: output name -> block column.
UNIT_IDS = {
    "bl_count": "geoid",
    "bg_count": "geoid_bg",
    "co_count": "geoid_co",
    "tr_count": "geoid_tr",
    "cs_count": "geoid_cs",
    "pl_count": "geoid_pl",
    "zc_count": "geoid_zc",
    "cd_count": "geoid_cd",
    "cbsa_count": "geoid_cbsa_id",
}

# The 14 rural definitions in output order: short name -> flag column.
# "lisc" is text, tested against the two values below instead of 1 and 0.
RURAL_DEFINITIONS = {
    "cms": "rural_cmsrhc_flag",
    "eda": "rural_eda_flag",
    "lisc": "rural_lisc",
    "fhfa": "rural_fhfa_flag",
    "forhp": "rural_forhp_flag",
    "far": "rural_far_flag",
    "cbsa": "rural_cbsa_flag",
    "msa": "rural_msa_flag",
    "uc": "rural_uc_flag",
    "rucc": "rural_rucc_flag",
    "uic": "rural_uic_flag",
    "ruca": "rural_ruca_flag",
    "usda": "rural_usda_flag",
    "ur10": "rural_ur10_flag",
}
LISC_RURAL = "Rural LISC Service Area"
LISC_NOT_RURAL = "Not Rural LISC Service Area"

# College levels counted per county.
COLLEGE_LEVELS = ["lvl_4yr_equivalent", "lvl_2yr_equivalent", "lvl_less_than_2yr",
                  "lvl_4yr_500up", "lvl_4yr_1000up", "lvl_4yr_2000up", "lvl_4yr_5000up"]

# The 41 job segments of the workplace employment counts.
JOB_SEGMENTS = [
    "all_jobs", "age_29_less", "age_30_54", "age_55_more",
    "earn_1250_less", "earn_1251_3333", "earn_3333_more",
    "naics_11", "naics_21", "naics_22", "naics_23", "naics_31_33", "naics_42", "naics_44_45",
    "naics_48_49", "naics_51", "naics_52", "naics_53", "naics_54", "naics_55", "naics_56",
    "naics_61", "naics_62", "naics_71", "naics_72", "naics_81", "naics_92",
    "ed_highschool_less", "ed_highschool_eq", "ed_associate", "ed_bachelor_high",
    "firm_age_0_1", "firm_age_2_3", "firm_age_4_5", "firm_age_6_10", "firm_age_11_more",
    "firm_size_0_19", "firm_size_20_49", "firm_size_50_249", "firm_size_250_499",
    "firm_size_500_more",
]
JOB_YEARS = [2017, 2012]
# Published names use a double underscore, except this one segment.
SINGLE_UNDERSCORE_SEGMENTS = {"ed_bachelor_high"}

# Hospital and research-centre record columns.
HOSPITAL_CLASSES = ["open_all", "open_acute", "open_cah", "closed_all", "closed_acute",
                    "closed_cah"]
RESEARCH_CLASSES = ["current", "past"]

# Advertised speed thresholds (Mbps) for population coverage.
UPLOAD_THRESHOLDS = [3, 5, 10, 25, 50, 100, 200, 500, 999]
DOWNLOAD_THRESHOLDS = [5, 10, 25, 50, 100, 200, 500, 999]
BROADBAND_DOWN, BROADBAND_UP = 25, 3


def _c(name: str) -> Column:
    return F.col(name)


def _rural_tests(short: str) -> tuple[Column, Column]:
    flag = RURAL_DEFINITIONS[short]
    if short == "lisc":
        return _c(flag) == LISC_RURAL, _c(flag) == LISC_NOT_RURAL
    return _c(flag) == 1, _c(flag) == 0


def population_aggs() -> list[Column]:
    return [F.sum(f"{m}{y}").alias(f"{m}{y}_sum") for m in YEARLY_MEASURES for y in YEARS]


def rural_block_count_aggs() -> list[Column]:
    return [A.count_where(f"rural_{d}_blcnt", _rural_tests(d)[0], "geoid")
            for d in RURAL_DEFINITIONS]


def rural_area_aggs() -> list[Column]:
    out = [F.sum("area_sqmi").alias("total_area_sum")]
    for d in RURAL_DEFINITIONS:
        rural, non_rural = _rural_tests(d)
        out += A.split_sums("area_sqmi", rural, non_rural, f"rural_{d}_area_sum",
                            f"non_rural_{d}_area_sum")
    return out


def rural_pop_aggs() -> list[Column]:
    out = []
    for d in RURAL_DEFINITIONS:
        rural, non_rural = _rural_tests(d)
        out += A.split_sums("pop2018", rural, non_rural, f"rural_{d}_pop_sum",
                            f"non_rural_{d}_pop_sum")
    return out


def eligibility_aggs() -> list[Column]:
    nmtc, oz = _c("nmtc_eligibility") == "Yes", _c("oz_eligibility") == "Yes"
    return [A.count_where("nmtc_blcnt", nmtc, "geoid"), A.count_where("oz_blcnt", oz, "geoid"),
            A.sum_where("nmtc_pop_sum", "pop2018", nmtc),
            A.sum_where("oz_pop_sum", "pop2018", oz)]


def college_aggs() -> list[Column]:
    out = [A.count_where("highed__blcnt", _c("highed__record_count") > 0, "geoid")]
    out += [A.count_where(f"highed__{lv}_blcnt", _c(f"highed__{lv}") > 0, "geoid")
            for lv in COLLEGE_LEVELS]
    out += [A.sum_where(f"highed__{lv}_sum_area", "area_sqmi", _c(f"highed__{lv}") >= 1)
            for lv in COLLEGE_LEVELS]
    return out


def job_column_name(segment: str, year: int) -> str:
    sep = "_" if segment in SINGLE_UNDERSCORE_SEGMENTS else "__"
    return f"lodes{sep}{segment}_{year}"


def job_aggs() -> list[Column]:
    return [F.sum(f"lodes_{s}_{y}").alias(job_column_name(s, y))
            for y in JOB_YEARS for s in JOB_SEGMENTS]


def facility_aggs() -> list[Column]:
    out = [A.count_present("hosp__record_count", "hosp__record_count")]
    out += [A.count_where(f"hosp__{c}_blcnt", _c(f"hosp__{c}") > 0, f"hosp__{c}")
            for c in HOSPITAL_CLASSES]
    out.append(A.count_present("ffrdc__record_count", "ffrdc__record_count"))
    out += [A.count_where(f"ffrdc__{c}_blcnt", _c(f"ffrdc__{c}") > 0, f"ffrdc__{c}")
            for c in RESEARCH_CLASSES]
    return out


def broadband_25_3() -> Column:
    return A.sum_where("f477_maxad_downup_2018dec_25_3_popsum", "pop2018",
                       (_c("f477_maxaddown_2018dec") >= BROADBAND_DOWN)
                       & (_c("f477_maxadup_2018dec") >= BROADBAND_UP))


def broadband_aggs() -> list[Column]:
    up, down = "f477_maxadup", "f477_maxaddown"
    out = [A.max_of(f"{up}_2014dec_max", f"{up}_2014dec"),
           A.max_of(f"{up}_2018dec_max", f"{up}_2018dec"),
           A.min_positive(f"{up}_2018dec_min", f"{up}_2018dec"),
           A.max_of(f"{up}_diff_14dec_18dec_max", f"{up}_diff_14dec_18dec"),
           A.max_of(f"{up}_all_fiber_2014dec_max", f"{up}_all_fiber_2014dec"),
           A.max_of(f"{up}_all_fiber_2018dec_max", f"{up}_all_fiber_2018dec"),
           A.max_of(f"{up}_all_fiber_diff_14dec_18dec_max", f"{up}_all_fiber_diff_14dec_18dec")]
    # Population served at any speed; the diff column is published with two underscores.
    served = [(f"{up}_2014dec", f"{up}_2014dec_popsum"),
              (f"{up}_2018dec", f"{up}_2018dec_popsum"),
              (f"{up}_diff_14dec_18dec", f"{up}_diff__14dec_18dec_popsum"),
              (f"{up}_all_fiber_2014dec", f"{up}_all_fiber_2014dec_popsum"),
              (f"{up}_all_fiber_2018dec", f"{up}_all_fiber_2018dec_popsum"),
              (f"{up}_all_fiber_diff_14dec_18dec", f"{up}_all_fiber_diff_14dec_18dec_popsum")]
    out += [A.sum_where(name, "pop2018", _c(c) > 0) for c, name in served]
    out += A.threshold_coverage(f"{up}_2018dec", "pop2018", UPLOAD_THRESHOLDS,
                                lambda t: f"{up}_2018dec_{t}_popsum")
    out += [A.max_of(f"{down}_2014dec_max", f"{down}_2014dec"),
            A.max_of(f"{down}_2018dec_max", f"{down}_2018dec"),
            A.min_positive(f"{down}_2018dec_min", f"{down}_2018dec"),
            A.max_of(f"{down}_all_fiber_2014dec_max", f"{down}_all_fiber_2014dec"),
            A.max_of(f"{down}_all_fiber_2018dec_max", f"{down}_all_fiber_2018dec")]
    out += [A.sum_where(f"{c}_popsum", "pop2018", _c(c) > 0)
            for c in (f"{down}_2014dec", f"{down}_2018dec", f"{down}_all_fiber_2014dec",
                      f"{down}_all_fiber_2018dec")]
    out += A.threshold_coverage(f"{down}_2018dec", "pop2018", DOWNLOAD_THRESHOLDS,
                                lambda t: f"{down}_2018dec_{t}_popsum")
    out.append(broadband_25_3())
    out += [A.weighted_sum(f"{down}_2018dec_pop_sum", f"{down}_2018dec", "pop2018"),
            A.weighted_sum(f"{up}_2018dec_pop_sum", f"{up}_2018dec", "pop2018")]
    return out


def _keyed(blocks: DataFrame, key: str = COUNTY_KEY) -> DataFrame:
    return blocks.where(F.col(key).isNotNull())


def rollup(blocks: DataFrame, aggs: list[Column], key: str = COUNTY_KEY) -> DataFrame:
    """Group non-null ``key`` rows and apply ``aggs``; repeated rows count each time."""
    return _keyed(blocks, key).groupBy(key).agg(*aggs)


def unit_counts(blocks: DataFrame, key: str = COUNTY_KEY) -> DataFrame:
    """Exact distinct counts of the nine geographic ids per county."""
    return A.distinct_counts(_keyed(blocks, key), [key], UNIT_IDS)


def approx_unit_counts(blocks: DataFrame, key: str = COUNTY_KEY, rsd: float = 0.01) -> DataFrame:
    """Distinct id counts per county from sketches, for very large block tables."""
    return A.approx_distinct_counts(_keyed(blocks, key), [key], UNIT_IDS, rsd)


def county_rollup(blocks: DataFrame, key: str = COUNTY_KEY) -> DataFrame:
    """The full county table: key plus every aggregate, in published column order."""
    wide = rollup(blocks, population_aggs() + rural_block_count_aggs() + rural_area_aggs()
                  + rural_pop_aggs() + eligibility_aggs() + college_aggs() + job_aggs()
                  + facility_aggs() + broadband_aggs(), key)
    distinct = unit_counts(blocks, key)
    sums = [f"{m}{y}_sum" for m in YEARLY_MEASURES for y in YEARS]
    rest = [c for c in wide.columns if c != key and c not in set(sums)]
    order = [key] + sums + list(UNIT_IDS) + rest
    return wide.join(distinct, key, "inner").select(*order)


def cbsa_rollup(blocks: DataFrame) -> DataFrame:
    """Blocks rolled up to metro areas."""
    key = "geoid_cbsa_id"
    totals = rollup(blocks, [F.count(F.lit(1)).alias("block_rows"),
                             F.sum("pop2018").alias("pop2018_sum"),
                             F.sum("hu2018").alias("hu2018_sum"),
                             F.sum("area_sqmi").alias("total_area_sum"),
                             broadband_25_3()], key)
    counties = A.distinct_counts(_keyed(blocks, key), [key], {"county_count": COUNTY_KEY})
    return totals.join(counties, key, "inner")


def state_rollup(blocks: DataFrame) -> DataFrame:
    """Blocks rolled up to states (first two characters of the county code)."""
    usda_rural, usda_non_rural = _rural_tests("usda")
    staged = _keyed(blocks).withColumn("geoid_st", F.substring(COUNTY_KEY, 1, 2))
    totals = staged.groupBy("geoid_st").agg(
        F.sum("pop2018").alias("pop2018_sum"), F.sum("hu2018").alias("hu2018_sum"),
        F.sum("area_sqmi").alias("total_area_sum"),
        *A.split_sums("pop2018", usda_rural, usda_non_rural, "rural_usda_pop_sum",
                      "non_rural_usda_pop_sum"),
        broadband_25_3())
    counties = A.distinct_counts(staged, ["geoid_st"], {"county_count": COUNTY_KEY})
    return totals.join(counties, "geoid_st", "inner")


def block_key_report(blocks: DataFrame, key: str = "geoid") -> DataFrame:
    """Block ids that are null or repeated, with their row count and distinct rows.

    The repeated ids are found on the narrow key column first; only the rows
    of those ids are then compared in full, so the whole-row comparison
    touches the few repeats rather than the whole table.
    """
    bad = key_violations(blocks.select(key), [key]).select(F.col(key).alias("__bad_key"))
    suspects = blocks.join(bad, F.col(key).eqNullSafe(F.col("__bad_key")), "left_semi")
    per_row = suspects.groupBy(*blocks.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy(key).agg(F.sum("n").alias("row_count"),
                                    F.count(F.lit(1)).alias("distinct_rows"))


# -- jobs over the tables under ``root`` ---------------------------------------

def _blocks(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "census_blocks")


def block_population_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Housing units, population and households per county and year 2010-2018."""
    return rollup(_blocks(spark, root), population_aggs())


def block_unit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct blocks, block groups, tracts and other units per county."""
    return unit_counts(_blocks(spark, root))


def approx_block_unit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct unit counts per county (within about 1% typical error)."""
    return approx_unit_counts(_blocks(spark, root))


def block_eligibility_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Blocks and population eligible for the two place-based programmes."""
    return rollup(_blocks(spark, root), eligibility_aggs())


def block_college_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Blocks holding colleges of each level and their land area."""
    return rollup(_blocks(spark, root), college_aggs())


def block_facility_counts(spark: SparkSession, root: str) -> DataFrame:
    """Blocks with hospital and research-centre records."""
    return rollup(_blocks(spark, root), facility_aggs())


def block_broadband_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Broadband speed extremes, threshold coverage and weighted sums per county."""
    return rollup(_blocks(spark, root), broadband_aggs())


def block_rural_split(spark: SparkSession, root: str) -> DataFrame:
    """Rural block counts and rural/non-rural area and population under 14 definitions."""
    return rollup(_blocks(spark, root), rural_block_count_aggs() + rural_area_aggs()
                  + rural_pop_aggs())


def block_job_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Workplace job counts by segment for 2017 and 2012 per county."""
    return rollup(_blocks(spark, root), job_aggs())


def broadband_rural_slice(spark: SparkSession, root: str) -> DataFrame:
    """Total, 25/3-served and rural/non-rural population per county."""
    return rollup(_blocks(spark, root), [F.sum("pop2018").alias("pop2018_sum"), broadband_25_3()]
                  + rural_pop_aggs())


def county_block_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The full county rollup table (key plus every aggregate)."""
    return county_rollup(_blocks(spark, root))


def cbsa_block_rollup(spark: SparkSession, root: str) -> DataFrame:
    return cbsa_rollup(_blocks(spark, root))


def state_block_rollup(spark: SparkSession, root: str) -> DataFrame:
    return state_rollup(_blocks(spark, root))


def block_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated block ids; empty when the key holds."""
    return block_key_report(_blocks(spark, root))


def publish_county_rollup(spark: SparkSession, root: str, name: str = ROLLUP_TABLE,
                          folder: str | None = None) -> DataFrame:
    """Compute the county rollup once, check its key and replace the published table."""
    return publish_table(county_block_rollup(spark, root), name, folder or output_path(spark, root, name),
                         keys=[COUNTY_KEY])
