"""The five-pillar preparedness score, its public table and summaries.

Pipeline: county health table -> pillar scores -> preparedness index ->
published table -> state and national means. The health table is
materialised once in the checkpoint folder because every later step reads it
several times (means, extremes, rank counts). All ranks are whole-table
percentile buckets computed by :func:`countylens.operators.ranking.percentile_scores`,
six of them in one pass.

Higher scores always mean better prepared: measures where a high value is
worse (age, vulnerability, projected need) are ranked descending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.functions.expressions import (allocate_by_share, composite_mean, label_bands,
                                              ratio, round_half_even, scaled_ratio, try_double)
from countylens.operators.ranking import Rank, percentile_scores, rescale_scores
from countylens.plans import forecast, health
from countylens.session import materialize, output_path
from countylens.sources.sinks import write_csv, write_layer, write_snapshot
from countylens.sources.tables import scan_table

PILLAR_COLUMNS = [
    "geoid", "name", "st_stusps", "total_estimated_bed_40_mins",
    "total_estimated_bed_40_mins_100k", "bed_score_1", "bed_score_2", "total_staff",
    "total_staff_dt", "total_staff_100k", "total_staff_dt_100k", "staff_score_1",
    "staff_score_2", "pct_65_over_2018", "dem_score_1", "dem_score_2", "svi_socioeconomic",
    "se_score_1", "icu_bed_max_needed", "icu_bed_max_needed_100k", "icuover_max_needed",
    "icuover_max_needed_100k", "proj_score_1", "proj_score_2",
]
INDEX_COLUMNS = PILLAR_COLUMNS + [
    "lat", "lon", "icuover_max_date", "icu_bed_max_date", "prep_score", "prep_score_old",
    "prep_score_1", "prep_score_2", "prep_level", "last_update",
]
# Public column names of the index columns that are published under another name.
PUBLIC_RENAMES = {
    "prep_score_1": "prep_score",
    "prep_score_2": "prep_score_alt",
    "bed_score_1": "pc_score",
    "staff_score_1": "hr_score",
    "dem_score_1": "dem_score",
    "se_score_1": "se_score",
    "proj_score_1": "covid_score",
    "last_update": "last_ihme_update",
}
PUBLIC_COLUMNS = [
    "geoid", "name", "st_stusps", "lat", "lon", "prep_score", "prep_score_alt", "prep_level",
    "icuover_max_date", "icu_bed_max_date", "pc_score", "total_estimated_bed_40_mins",
    "total_estimated_bed_40_mins_100k", "hr_score", "total_staff_dt", "total_staff_dt_100k",
    "dem_score", "pct_65_over_2018", "se_score", "svi_socioeconomic", "covid_score",
    "icu_bed_max_needed", "icu_bed_max_needed_100k", "last_ihme_update", "geom",
]
SUMMARY_COLUMNS = [
    "prep_score", "pc_score", "total_estimated_bed_40_mins", "total_estimated_bed_40_mins_100k",
    "hr_score", "total_staff_dt", "total_staff_dt_100k", "dem_score", "pct_65_over_2018",
    "se_score", "svi_socioeconomic", "covid_score", "icuover_max_needed",
    "icuover_max_needed_100k",
]
NATIONAL_LABEL = "United States"

# Percentile pillars: output -> (ranked column, descending).
PERCENTILE_PILLARS = {
    "bed_score_1": Rank("total_estimated_bed_40_mins_100k"),
    "staff_score_1": Rank("total_staff_dt_100k"),
    "staff_score_2": Rank("total_staff_100k"),
    "dem_score_1": Rank("pct_65_over_2018", descending=True),
    "se_score_1": Rank("svi_socioeconomic", descending=True),
    "proj_score_1": Rank("icu_bed_max_needed_100k", descending=True),
}
RESCALED_PILLARS = {
    "bed_score_2": Rank("total_estimated_bed_40_mins_100k"),
    "dem_score_2": Rank("pct_65_over_2018", descending=True),
    "proj_score_2": Rank("icuover_max_needed_100k", descending=True),
}
# Catalog name of the public score table.
PUBLIC_TABLE = "county_preparedness"
# Display rounding applied last: column -> decimals.
DISPLAY_DIGITS = {
    "svi_socioeconomic": 2,
    "icuover_max_needed_100k": 2,
    "pct_65_over_2018": 1,
    "total_estimated_bed_40_mins_100k": 0,
    "total_staff_dt_100k": 0,
}


def pillar_inputs(health_table: DataFrame, states: DataFrame) -> DataFrame:
    """Cleaned inputs of the pillars, in the order the scoring defines.

    The sentinel is replaced by the mean over all counties before rows are
    dropped; the rates are computed before null beds and staff become 0.
    """
    st = states.select("geoid_st", "st_total_population_2018")
    df = health_table.join(st, "geoid_st", "left")
    df = health.impute_sentinel_mean(df, "svi_socioeconomic")
    pop, sp = "total_population_2018", "st_total_population_2018"
    df = df.withColumns({
        "total_estimated_bed_40_mins_100k": scaled_ratio("total_estimated_bed_40_mins", pop, 1e5),
        "total_staff_100k": scaled_ratio("total_staff", pop, 1e5),
        "total_staff_dt_100k": scaled_ratio("total_staff_dt", pop, 1e5),
        "icu_bed_max_needed_100k": allocate_by_share("icu_bed_max_needed", pop, sp),
        "icuover_max_needed_100k": allocate_by_share("icuover_max_needed", pop, sp),
    })
    df = df.where(F.col("pct_65_over_2018").isNotNull() & F.col("svi_socioeconomic").isNotNull())
    return df.withColumns({
        "total_estimated_bed_40_mins": F.coalesce("total_estimated_bed_40_mins", F.lit(0)),
        "total_estimated_bed_40_mins_100k": F.coalesce("total_estimated_bed_40_mins_100k",
                                                       F.lit(0.0)),
        "total_staff_dt_100k": F.coalesce("total_staff_dt_100k", F.lit(0.0)),
    })


def pillar_scores_of(inputs: DataFrame, method: str = "sql") -> DataFrame:
    """The nine pillar scores (six percentiles in one pass, three rescales)."""
    return percentile_scores(rescale_scores(inputs, RESCALED_PILLARS), "geoid", PERCENTILE_PILLARS,
                             method=method)


def index_of(pillars: DataFrame, release_date, method: str = "sql") -> DataFrame:
    """Composites, their percentiles and level, then display rounding."""
    df = pillars.withColumns({
        "lat": try_double("lat"),
        "lon": try_double("lon"),
        "prep_score": composite_mean(["bed_score_1", "staff_score_1", "dem_score_1",
                                      "se_score_1", "proj_score_1"]),
        "prep_score_old": composite_mean(["bed_score_1", "staff_score_1", "dem_score_1",
                                          "se_score_1", "proj_score_2"]),
        "last_update": F.lit(release_date).cast("date"),
    })
    df = percentile_scores(df, "geoid", {"prep_score_1": Rank("prep_score"),
                                         "prep_score_2": Rank("prep_score_old")}, method=method)
    df = df.withColumn("prep_level", label_bands("prep_score_1"))
    return df.withColumns({c: round_half_even(c, d) for c, d in DISPLAY_DIGITS.items()})


def publish_of(index: DataFrame, counties: DataFrame) -> DataFrame:
    """Public columns under their public names, with county geometry."""
    source = {public: name for name, public in PUBLIC_RENAMES.items()}
    public = index.select(*[F.col(source.get(c, c)).alias(c) for c in PUBLIC_COLUMNS
                            if c != "geom"])
    return public.join(counties.select("geoid", "geom"), "geoid", "left").select(*PUBLIC_COLUMNS)


def summaries_of(index: DataFrame) -> DataFrame:
    """State means and the national mean in one aggregate (grouping sets).

    Every averaged column is in the index, so neither the public table nor its
    geometry is read. The national row is the mean over all counties, not over
    state means. ``gid`` is 0 on state rows and 1 on the national row.
    """
    source = {public: name for name, public in PUBLIC_RENAMES.items()}
    rows = index.select("st_stusps", *[F.col(source.get(c, c)).alias(c)
                                       for c in [*SUMMARY_COLUMNS, "last_ihme_update"]])
    aggs = [F.avg(F.col(c).cast("double")).alias(c) for c in SUMMARY_COLUMNS]
    aggs.append(F.max("last_ihme_update").alias("last_ihme_update"))
    return (rows.rollup("st_stusps").agg(*aggs, F.grouping_id().alias("gid")))


# -- pipeline ------------------------------------------------------------------

class ScoreRun:
    """Intermediate tables of one scoring run, each computed once on demand."""

    def __init__(self, spark: SparkSession, root: str, method: str = "sql"):
        self.spark, self.root, self.method = spark, root, method
        self._health = self._pillars = self._index = None
        self._release = None

    @property
    def release(self):
        if self._release is None:
            self._release = forecast.newest_release_date(
                scan_table(self.spark, self.root, "forecast_runs", ["release_path"]))
        return self._release

    @property
    def health_table(self) -> DataFrame:
        if self._health is None:
            self._health = materialize(health.build_health_table(self.spark, self.root,
                                                                 self.release),
                                       "county-health")
        return self._health

    @property
    def pillars(self) -> DataFrame:
        if self._pillars is None:
            states = scan_table(self.spark, self.root, "state_areas")
            inputs = pillar_inputs(self.health_table, states)
            scored = pillar_scores_of(inputs, self.method)
            self._pillars = materialize(scored.select(*PILLAR_COLUMNS, "lat", "lon",
                                                      "icuover_max_date", "icu_bed_max_date"),
                                        "pillar-scores")
        return self._pillars

    @property
    def index(self) -> DataFrame:
        if self._index is None:
            self._index = materialize(index_of(self.pillars, self.release, self.method)
                                      .select(*INDEX_COLUMNS), "preparedness-index")
        return self._index

    def published(self) -> DataFrame:
        counties = scan_table(self.spark, self.root, "county_areas", ["geoid", "geom"])
        return publish_of(self.index, counties)

    def summaries(self) -> DataFrame:
        return summaries_of(self.index)

    def state_averages(self) -> DataFrame:
        return (self.summaries().where(F.col("gid") == 0)
                .select("st_stusps", *SUMMARY_COLUMNS, "last_ihme_update"))

    def national_average(self) -> DataFrame:
        return (self.summaries().where(F.col("gid") == 1)
                .select(F.lit(NATIONAL_LABEL).alias("country"), *SUMMARY_COLUMNS,
                        "last_ihme_update"))


def refresh(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Run the whole update and write every output under ``out``, replacing each.

    Writes the forecast peak snapshot (dated by release), the county health
    table, the full index, the public table and the state and national
    summary files; returns the public table as written.
    """
    run = ScoreRun(spark, root)
    fc = scan_table(spark, root, "forecast_runs")
    peaks = forecast.forecast_state_peaks(fc, scan_table(spark, root, "state_areas"), run.release)
    write_snapshot(peaks, f"{out}/forecast_peaks", run.release, "release_date")
    write_layer(run.health_table, f"{out}/attr_county_health", keys=["geoid"])
    write_layer(run.index, f"{out}/county_preparedness_full", keys=["geoid"])
    write_layer(run.published(), f"{out}/county_preparedness", keys=["geoid"], table=PUBLIC_TABLE)
    write_csv(run.state_averages().coalesce(1), f"{out}/state_preparedness_csv")
    write_csv(run.national_average().coalesce(1), f"{out}/national_preparedness_csv")
    return spark.read.parquet(f"{out}/county_preparedness")


# -- jobs over the tables under ``root`` ---------------------------------------

def pillar_scores(spark: SparkSession, root: str) -> DataFrame:
    return ScoreRun(spark, root).pillars.select(*PILLAR_COLUMNS)


def density_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Counties ranked into 100 buckets by population density, and density rescaled."""
    counties = scan_table(spark, root, "county_areas", ["geoid", "land_sqmi"])
    people = scan_table(spark, root, "county_profiles", ["geoid", "total_population_2018"])
    table = counties.join(people, "geoid", "left").select(
        "geoid", ratio("total_population_2018", "land_sqmi").alias("pop_density"))
    rescaled = rescale_scores(table, {"density_rescaled": Rank("pop_density")})
    return (percentile_scores(rescaled, "geoid", {"density_pct": Rank("pop_density")})
            .select("geoid", "pop_density", "density_pct", "density_rescaled"))


def preparedness_index(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored full index and return it."""
    target = output_path(spark, root, "county_preparedness_full")
    write_layer(ScoreRun(spark, root).index, target, keys=["geoid"])
    return spark.read.parquet(target)


def published_scores(spark: SparkSession, root: str) -> DataFrame:
    """Replace the public table, as files and in the catalog, and return it."""
    target = output_path(spark, root, PUBLIC_TABLE)
    write_layer(ScoreRun(spark, root).published(), target, keys=["geoid"], table=PUBLIC_TABLE)
    return spark.read.parquet(target)


def _exported(averages: DataFrame, target: str) -> DataFrame:
    """Write a summary as one headed text file and return its rows."""
    averages = materialize(averages, "averages")
    write_csv(averages.coalesce(1), target)
    return averages


def state_score_averages(spark: SparkSession, root: str) -> DataFrame:
    """State means of the published scores, exported as text."""
    return _exported(ScoreRun(spark, root).state_averages(), output_path(spark, root, "state_preparedness_csv"))


def national_score_average(spark: SparkSession, root: str) -> DataFrame:
    """National mean of the published scores, exported as text."""
    return _exported(ScoreRun(spark, root).national_average(),
                     output_path(spark, root, "national_preparedness_csv"))


def prep_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counties per state in each preparedness level (a null level is its own row)."""
    return (ScoreRun(spark, root).index.groupBy("st_stusps", "prep_level")
            .agg(F.count(F.lit(1)).alias("county_count")))


def pillar_scores_spread(spark: SparkSession, root: str) -> DataFrame:
    """Percentile pillars and composites under the older even-spreading bucket rule."""
    run = ScoreRun(spark, root, method="spread")
    return run.index.select("geoid", "bed_score_1", "staff_score_1", "staff_score_2",
                            "dem_score_1", "se_score_1", "proj_score_1", "prep_score_1",
                            "prep_score_2")


def approx_percentile_scores(spark: SparkSession, root: str) -> DataFrame:
    """The five percentile pillars for very many counties.

    The range-partitioned exact ranking already bounds every task, so the
    approximate variant uses it as well and is exact.
    """
    return ScoreRun(spark, root).pillars.select("geoid", "bed_score_1", "staff_score_1",
                                                "dem_score_1", "se_score_1", "proj_score_1")


def preparedness_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return refresh(spark, root, out or output_path(spark, root, "preparedness"))


# Reference SQL (DuckDB) for the preparedness index computed from a county
# health table registered as ``county_health`` and the ``state_areas`` table.
INDEX_FROM_HEALTH_SQL = """
WITH h AS (
  SELECT c.*, s.st_total_population_2018 AS sp
  FROM county_health AS c LEFT JOIN state_areas AS s USING (geoid_st)
), imputed AS (
  SELECT *, CASE WHEN svi_socioeconomic = -999
                 THEN (SELECT avg(svi_socioeconomic) FROM county_health)
                 ELSE svi_socioeconomic END AS svi
  FROM h
), rates AS (
  SELECT *,
    CAST(total_estimated_bed_40_mins AS DOUBLE) * 100000 / NULLIF(total_population_2018, 0) AS bed_rate,
    CAST(total_staff AS DOUBLE) * 100000 / NULLIF(total_population_2018, 0) AS staff_rate,
    CAST(total_staff_dt AS DOUBLE) * 100000 / NULLIF(total_population_2018, 0) AS staff_dt_rate,
    icu_bed_max_needed * 100000 / NULLIF(sp, 0)
      * (CAST(total_population_2018 AS DOUBLE) / NULLIF(sp, 0)) AS icu_rate,
    icuover_max_needed * 100000 / NULLIF(sp, 0)
      * (CAST(total_population_2018 AS DOUBLE) / NULLIF(sp, 0)) AS icuover_rate
  FROM imputed
), kept AS (
  SELECT geoid, name, st_stusps, lat, lon, icuover_max_date, icu_bed_max_date,
    coalesce(total_estimated_bed_40_mins, 0) AS total_estimated_bed_40_mins,
    coalesce(bed_rate, 0) AS bed_rate, total_staff, total_staff_dt, staff_rate,
    coalesce(staff_dt_rate, 0) AS staff_dt_rate, pct_65_over_2018, svi,
    icu_bed_max_needed, icu_rate, icuover_max_needed, icuover_rate
  FROM rates
  WHERE pct_65_over_2018 IS NOT NULL AND svi IS NOT NULL
), ext AS (
  SELECT min(bed_rate) AS b_lo, max(bed_rate) AS b_hi,
         min(-pct_65_over_2018) AS d_lo, max(-pct_65_over_2018) AS d_hi,
         min(-icuover_rate) AS o_lo, max(-icuover_rate) AS o_hi
  FROM kept
), p_bed AS (SELECT geoid, NTILE(100) OVER (ORDER BY bed_rate, geoid) AS bed_score_1 FROM kept),
p_staff AS (SELECT geoid, NTILE(100) OVER (ORDER BY staff_dt_rate, geoid) AS staff_score_1 FROM kept),
p_staff2 AS (SELECT geoid, NTILE(100) OVER (ORDER BY staff_rate, geoid) AS staff_score_2
             FROM kept WHERE staff_rate IS NOT NULL),
p_dem AS (SELECT geoid, NTILE(100) OVER (ORDER BY -pct_65_over_2018, geoid) AS dem_score_1 FROM kept),
p_se AS (SELECT geoid, NTILE(100) OVER (ORDER BY -svi, geoid) AS se_score_1 FROM kept),
p_proj AS (SELECT geoid, NTILE(100) OVER (ORDER BY -icu_rate, geoid) AS proj_score_1
           FROM kept WHERE icu_rate IS NOT NULL),
scored AS (
  SELECT k.*, p_bed.bed_score_1, p_staff.staff_score_1, p_staff2.staff_score_2,
    p_dem.dem_score_1, p_se.se_score_1, p_proj.proj_score_1,
    CAST(CASE WHEN ext.b_hi = ext.b_lo THEN 50
              ELSE trunc((k.bed_rate - ext.b_lo) / (ext.b_hi - ext.b_lo) * 100) END AS INTEGER)
      AS bed_score_2,
    CAST(CASE WHEN ext.d_hi = ext.d_lo THEN 50
              ELSE trunc((-k.pct_65_over_2018 - ext.d_lo) / (ext.d_hi - ext.d_lo) * 100) END
         AS INTEGER) AS dem_score_2,
    CAST(CASE WHEN k.icuover_rate IS NULL THEN NULL WHEN ext.o_hi = ext.o_lo THEN 50
              ELSE trunc((-k.icuover_rate - ext.o_lo) / (ext.o_hi - ext.o_lo) * 100) END
         AS INTEGER) AS proj_score_2
  FROM kept AS k CROSS JOIN ext
  LEFT JOIN p_bed USING (geoid) LEFT JOIN p_staff USING (geoid)
  LEFT JOIN p_staff2 USING (geoid) LEFT JOIN p_dem USING (geoid)
  LEFT JOIN p_se USING (geoid) LEFT JOIN p_proj USING (geoid)
), composite AS (
  SELECT *,
    (bed_score_1 + staff_score_1 + dem_score_1 + se_score_1 + proj_score_1) / 5.0 AS prep_score,
    (bed_score_1 + staff_score_1 + dem_score_1 + se_score_1 + proj_score_2) / 5.0
      AS prep_score_old
  FROM scored
), p1 AS (SELECT geoid, NTILE(100) OVER (ORDER BY prep_score, geoid) AS prep_score_1
          FROM composite WHERE prep_score IS NOT NULL),
p2 AS (SELECT geoid, NTILE(100) OVER (ORDER BY prep_score_old, geoid) AS prep_score_2
       FROM composite WHERE prep_score_old IS NOT NULL)
SELECT geoid, name, st_stusps, total_estimated_bed_40_mins,
  round_even(bed_rate, 0) AS total_estimated_bed_40_mins_100k,
  bed_score_1, bed_score_2, total_staff, total_staff_dt,
  staff_rate AS total_staff_100k, round_even(staff_dt_rate, 0) AS total_staff_dt_100k,
  staff_score_1, staff_score_2,
  round_even(pct_65_over_2018 * 10, 0) / 10 AS pct_65_over_2018, dem_score_1, dem_score_2,
  round_even(svi * 100, 0) / 100 AS svi_socioeconomic, se_score_1,
  icu_bed_max_needed, icu_rate AS icu_bed_max_needed_100k, icuover_max_needed,
  round_even(icuover_rate * 100, 0) / 100 AS icuover_max_needed_100k,
  proj_score_1, proj_score_2,
  TRY_CAST(NULLIF(trim(lat), '') AS DOUBLE) AS lat, TRY_CAST(NULLIF(trim(lon), '') AS DOUBLE) AS lon,
  icuover_max_date, icu_bed_max_date, prep_score, prep_score_old, prep_score_1, prep_score_2,
  CASE WHEN prep_score_1 <= 20 THEN 'Very Low' WHEN prep_score_1 <= 40 THEN 'Low'
       WHEN prep_score_1 <= 60 THEN 'Medium' WHEN prep_score_1 <= 80 THEN 'High'
       WHEN prep_score_1 IS NOT NULL THEN 'Very High' END AS prep_level
FROM composite LEFT JOIN p1 USING (geoid) LEFT JOIN p2 USING (geoid)
"""
