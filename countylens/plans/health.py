"""The county health table and the checks on its inputs.

One row per county: county attributes, hospital capacity, beds in reach,
population, social vulnerability, the latest cases and the state's forecast
peaks, with ten ratios. Every lookup is first reduced to one row per county
(or state), so the enrichment is a chain of key-to-key left joins in which
adaptive execution broadcasts whatever side is small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.functions.expressions import ratio, round_half_even, scaled_ratio
from countylens.plans import cases, facilities, forecast
from countylens.session import output_path
from countylens.sources.sinks import write_layer
from countylens.sources.tables import COUNTY_COLUMNS, PROFILE_COLUMNS, SVI_COLUMNS, scan_table

# Missing-value sentinel of the vulnerability table.
SVI_SENTINEL = -999.0

# Vulnerability columns under their health-table names.
SVI_RENAMES = {
    "EP_DISABL": "pct_disability",
    "EP_NOVEH": "pct_no_vehicle",
    "EP_MUNIT": "pct_10_more_units_housing",
    "RPL_THEME1": "svi_socioeconomic",
    "RPL_THEMES": "svi_all",
}

HEALTH_COLUMNS = [
    "geoid", "name", "namelsad", "st_stusps", "geoid_st", "lat", "lon", "land_sqmi",
    "confirm", "deaths", "recovered", "active", "covid_19_latest_update",
    "total_staff", "total_staff_dt", "hospital_count", "hospitals_name",
    "total_licensed_bed", "total_staffed_bed", "total_icu_bed", "potential_increase_beds",
    "median_bed_utiliz", "hospitals_name_40_mins", "total_estimated_bed_40_mins",
    "all_beds_40_mins_per_1000", "icu_beds_per_1000", "icu_beds_per_1000_elder",
    "icu_beds_per_100k", "icu_beds_per_100k_elder", "total_population_2018", "pop_density",
    "population_65_over_2018", "population_85_over_2018", "pct_65_over_2018",
    "pct_85_over_2018", "pop_over_65_not_covered_by_health_insurance_pct_2018",
    "unemployed_pct_2018", "under_poverty_level_pct_2018", "capita_income_past_12_months_2018",
    "pct_disability", "pct_no_vehicle", "pct_10_more_units_housing", "svi_socioeconomic",
    "svi_all", "confirm_pct", "death_pct",
] + forecast.peak_columns()


def health_ratios(df: DataFrame) -> DataFrame:
    """The ten county ratios; zero or null denominators give null."""
    pop, p65 = "total_population_2018", "population_65_over_2018"
    return df.withColumns({
        "pop_density": ratio(pop, "land_sqmi"),
        "confirm_pct": ratio("confirm", pop, 100),
        "death_pct": ratio("deaths", "confirm", 100),
        "all_beds_40_mins_per_1000": scaled_ratio("total_estimated_bed_40_mins", pop, 1000),
        "pct_65_over_2018": ratio(p65, pop, 100),
        "pct_85_over_2018": ratio("population_85_over_2018", pop, 100),
        "icu_beds_per_1000": round_half_even(scaled_ratio("total_icu_bed", pop, 10000)) / 10,
        "icu_beds_per_1000_elder": round_half_even(scaled_ratio("total_icu_bed", p65, 10000)) / 10,
        "icu_beds_per_100k": round_half_even(scaled_ratio("total_icu_bed", pop, 100000)),
        "icu_beds_per_100k_elder": round_half_even(scaled_ratio("total_icu_bed", p65, 100000)),
    })


def assemble_health(counties: DataFrame, profiles: DataFrame, svi: DataFrame,
                    capacity: DataFrame, beds: DataFrame, latest: DataFrame,
                    peaks: DataFrame) -> DataFrame:
    """Left-join the per-county lookups (and the per-state peaks) onto the counties."""
    spine = counties.select("geoid", "name", "namelsad", "st_stusps", "geoid_st", "lat", "lon",
                            "land_sqmi")
    svi_cols = svi.select(F.col("FIPS").alias("geoid"),
                          *[F.col(c).alias(n) for c, n in SVI_RENAMES.items()])
    case_cols = latest.select("geoid", "confirm", "deaths", "recovered", "active",
                              F.col("latest_update").alias("covid_19_latest_update"))
    cap = capacity.where(F.col("geoid").isNotNull())
    peak_cols = peaks.select("geoid_st", *forecast.peak_columns())
    joined = (spine.join(beds, "geoid", "left")
              .join(cap, "geoid", "left")
              .join(profiles, "geoid", "left")
              .join(svi_cols, "geoid", "left")
              .join(case_cols, "geoid", "left")
              .join(peak_cols, "geoid_st", "left"))
    return health_ratios(joined).select(*HEALTH_COLUMNS)


def build_health_table(spark: SparkSession, root: str, release=None) -> DataFrame:
    """The county health table from the raw tables under ``root``.

    ``release`` is the newest forecast release date when the caller already
    knows it; otherwise it is read from the forecast table.
    """
    counties = scan_table(spark, root, "county_areas", COUNTY_COLUMNS)
    hospitals = scan_table(spark, root, "hospital_beds")
    areas = scan_table(spark, root, "drive_areas", ["catchment_id", "name", "type", "status",
                                                    "beds", "geom"])
    shapes = counties.select("geoid", "geom")
    capacity = facilities.capacity_by_county(
        hospitals, facilities.hospital_county_pairs(hospitals, shapes))
    beds = facilities.beds_by_county(areas, shapes, facilities.area_county_pairs(areas, shapes))
    latest = cases.case_latest_snapshot(spark, root)
    fc = scan_table(spark, root, "forecast_runs")
    if release is None:
        release = forecast.newest_release_date(fc)
    peaks = forecast.forecast_state_peaks(fc, scan_table(spark, root, "state_areas"), release)
    return assemble_health(counties, scan_table(spark, root, "county_profiles", PROFILE_COLUMNS),
                           scan_table(spark, root, "svi_scores", SVI_COLUMNS), capacity, beds,
                           latest, peaks)


def impute_sentinel_mean(df: DataFrame, col: str, sentinel: float = SVI_SENTINEL,
                         include_sentinel: bool = True, out: str | None = None) -> DataFrame:
    """Replace ``sentinel`` in ``col`` by the column mean; nulls stay null.

    With ``include_sentinel`` the mean counts the sentinel values themselves
    (as the published score does); otherwise it is the mean of real values.
    The mean is one aggregate value read back as a constant.
    """
    c = F.col(col)
    source = c if include_sentinel else F.when(c != sentinel, c)
    mean = df.agg(F.avg(source)).first()[0]
    return df.withColumn(out or col, F.when(c == sentinel, F.lit(mean).cast("double"))
                         .otherwise(c))


def lookup_gaps(counties: DataFrame, profiles: DataFrame, svi: DataFrame) -> DataFrame:
    """Counties lacking a profile or vulnerability row, with a sentinel, or zero population/land."""
    prof = profiles.select("geoid", F.lit(True).alias("__has_profile"), "total_population_2018")
    sv = svi.select(F.col("FIPS").alias("geoid"), F.lit(True).alias("__has_svi"),
                    F.col("RPL_THEME1"))
    flags = (counties.select("geoid", "land_sqmi")
             .join(prof, "geoid", "left").join(sv, "geoid", "left")
             .select("geoid",
                     F.col("__has_profile").isNull().alias("missing_profile"),
                     F.col("__has_svi").isNull().alias("missing_svi"),
                     F.coalesce(F.col("RPL_THEME1") == SVI_SENTINEL, F.lit(False))
                     .alias("svi_sentinel"),
                     F.coalesce(F.col("total_population_2018") == 0, F.lit(False))
                     .alias("zero_population"),
                     F.coalesce(F.col("land_sqmi") == 0, F.lit(True)).alias("zero_land")))
    return flags.where(F.col("missing_profile") | F.col("missing_svi") | F.col("svi_sentinel")
                       | F.col("zero_population") | F.col("zero_land"))


# -- jobs over the tables under ``root`` ---------------------------------------

def county_health_table(spark: SparkSession, root: str) -> DataFrame:
    return build_health_table(spark, root)


def publish_health_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the county health table, replacing the previous one, and read it back."""
    target = target or output_path(spark, root, "county_health")
    write_layer(build_health_table(spark, root), target, keys=["geoid"])
    return spark.read.parquet(target)


def svi_imputed(spark: SparkSession, root: str) -> DataFrame:
    """The socioeconomic percentile with its sentinel replaced by two kinds of mean."""
    svi = scan_table(spark, root, "svi_scores", ["FIPS", "RPL_THEME1"])
    out = impute_sentinel_mean(svi, "RPL_THEME1", out="svi_socioeconomic")
    out = impute_sentinel_mean(out, "RPL_THEME1", include_sentinel=False,
                               out="svi_socioeconomic_clean")
    return out.select("FIPS", "RPL_THEME1", "svi_socioeconomic", "svi_socioeconomic_clean")


def county_lookup_gaps(spark: SparkSession, root: str) -> DataFrame:
    return lookup_gaps(scan_table(spark, root, "county_areas", ["geoid", "land_sqmi"]),
                       scan_table(spark, root, "county_profiles",
                                  ["geoid", "total_population_2018"]),
                       scan_table(spark, root, "svi_scores", ["FIPS", "RPL_THEME1"]))
