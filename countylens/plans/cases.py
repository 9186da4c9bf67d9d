"""Daily case files turned into a county-by-day history, a wide table and a
latest snapshot, with the checks run on the files.

The history is stored long, one row per county and report day, partitioned
by day: loading a day rewrites only that day's partition, and the latest
snapshot reads a single partition. Rows are reduced per (FIPS, day) before
they meet the county table, so repeated rows and repeats of one FIPS in a day
cost one partial aggregate, and the join sees at most one row per county-day.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylens.functions.expressions import ratio, report_date_from_file
from countylens.session import materialize, output_path
from countylens.sources.daily_files import readable_reports, scan_daily_reports, unreadable_files
from countylens.sources.sinks import write_day_partitions, write_layer, write_snapshot
from countylens.sources.tables import REPORT_COLUMNS, scan_table

log = logging.getLogger(__name__)

MEASURES = {"Confirmed": "confirmed", "Deaths": "deaths", "Recovered": "recovered",
            "Active": "active"}
# First day of the reporting span.
SPAN_START = "2020-03-22"


class NoReportsLoadedError(RuntimeError):
    """No daily case file could be read."""


def dated_reports(reports: DataFrame) -> DataFrame:
    """Report rows with ``report_date`` from the file name; unreadable names dropped."""
    return (reports.withColumn("report_date", report_date_from_file("source_file"))
            .where(F.col("report_date").isNotNull()))


def county_day_history(reports: DataFrame, counties: DataFrame) -> DataFrame:
    """One row per county and report day: the maxima of the four counts.

    FIPS must equal the county geoid exactly as text. Each measure's maximum
    is taken on its own, skipping nulls.
    """
    per_code = (dated_reports(reports).where(F.col("FIPS").isNotNull())
                .groupBy("FIPS", "report_date")
                .agg(*[F.max(c).alias(n) for c, n in MEASURES.items()]))
    keys = counties.select(F.col("geoid"))
    return (per_code.join(keys, per_code["FIPS"] == keys["geoid"], "inner")
            .select("geoid", "report_date", *MEASURES.values()))


def loaded_days(reports: DataFrame) -> DataFrame:
    """Distinct readable report days."""
    return dated_reports(reports).select("report_date").distinct()


def skipped_days(reports: DataFrame, start: str = SPAN_START) -> DataFrame:
    """Days from ``start`` to the last loaded day with no file."""
    days = loaded_days(reports)
    span = (days.agg(F.max("report_date").alias("last"))
            .where(F.col("last") >= F.lit(start).cast("date"))
            .select(F.explode(F.sequence(F.lit(start).cast("date"), F.col("last")))
                    .alias("report_date")))
    return span.join(days, "report_date", "left_anti")


def latest_day(reports: DataFrame):
    """The greatest readable report day (a single value), or None."""
    return dated_reports(reports).agg(F.max("report_date")).first()[0]


def latest_snapshot(history: DataFrame, counties: DataFrame, latest) -> DataFrame:
    """Every county with its counts on ``latest``; counties absent that day get nulls."""
    day = (history.where(F.col("report_date") == F.lit(latest))
           .select("geoid", F.col("confirmed").alias("confirm"), "deaths", "recovered", "active"))
    return (counties.select("geoid", "name", "st_stusps")
            .withColumn("latest_update", F.lit(latest).cast("date"))
            .join(day, "geoid", "left"))


def wide_history(history: DataFrame, counties: DataFrame, days: list, latest) -> DataFrame:
    """Every county with ``<measure>_MM_dd_yyyy`` columns for each loaded day.

    The list of days is an explicit argument of the pivot, so Spark does not
    run a job to discover it and the width is known up front.
    """
    labels = {d: d.strftime("%m_%d_%Y") for d in days}
    pivoted = (history.groupBy("geoid")
               .pivot("report_date", days)
               .agg(*[F.max(m).alias(m) for m in MEASURES.values()]))
    renames = {}
    for d in days:
        for m in MEASURES.values():
            source = f"{d.isoformat()}_{m}" if len(MEASURES) > 1 else d.isoformat()
            renames[source] = f"{m}_{labels[d]}"
    pivoted = pivoted.withColumnsRenamed(renames)
    ordered = [f"{m}_{labels[d]}" for m in MEASURES.values() for d in days]
    return (counties.select("geoid", "name", "st_stusps")
            .withColumn("latest_update", F.lit(latest).cast("date"))
            .join(pivoted, "geoid", "left")
            .select("geoid", "name", "st_stusps", "latest_update", *ordered))


def load_daily_cases(reports: DataFrame, counties: DataFrame, target: str) -> DataFrame:
    """Write the county-day history under ``target``, partitioned by report day.

    Only the days present in ``reports`` are replaced. Days of the span
    without a file are logged; with no readable file at all the load fails.
    """
    days = sorted(r[0] for r in loaded_days(reports).collect())
    if not days:
        raise NoReportsLoadedError("no daily case file could be read; nothing was loaded")
    missing = [r[0] for r in skipped_days(reports).collect()]
    if missing:
        log.warning("no daily case file for %d day(s): %s", len(missing),
                    ", ".join(d.isoformat() for d in missing))
    # The history is small (counties x days): one file per day is enough.
    history = county_day_history(reports, counties).repartition("report_date")
    write_day_partitions(history, target, "report_date")
    return reports.sparkSession.read.parquet(target)


def duplicate_keys(reports: DataFrame) -> DataFrame:
    """County codes appearing more than once in one day's file."""
    return (dated_reports(reports).where(F.col("FIPS").isNotNull())
            .groupBy("report_date", F.col("FIPS").alias("fips"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("Confirmed").alias("distinct_confirmed"))
            .where(F.col("row_count") > 1))


def padding_misses(reports: DataFrame, counties: DataFrame) -> DataFrame:
    """Short FIPS codes that match a county only after left-padding with zeros."""
    codes = (reports.where(F.col("FIPS").isNotNull() & (F.length("FIPS") < 5))
             .groupBy(F.col("FIPS").alias("fips")).agg(F.count(F.lit(1)).alias("row_count")))
    keys = counties.select("geoid")
    unmatched = codes.join(keys, codes["fips"] == keys["geoid"], "left_anti")
    return (unmatched.join(keys, F.lpad("fips", 5, "0") == keys["geoid"], "inner")
            .select("fips", "geoid", "row_count"))


# -- jobs over the tables under ``root`` ---------------------------------------

def _reports(spark, root):
    return scan_table(spark, root, "daily_reports", REPORT_COLUMNS)


def _counties(spark, root):
    return scan_table(spark, root, "county_areas", ["geoid", "name", "st_stusps"])


def daily_case_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the daily files into the long history (written by day) and return it."""
    target = target or output_path(spark, root, "daily_case_history")
    return load_daily_cases(_reports(spark, root), _counties(spark, root), target)


def case_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every county with its counts on the last loaded report day."""
    reports = _reports(spark, root)
    latest = latest_day(reports)
    if latest is None:
        raise NoReportsLoadedError("no daily case file could be read")
    counties = _counties(spark, root)
    history = county_day_history(reports.where(report_date_from_file("source_file")
                                                == F.lit(latest)), counties)
    return latest_snapshot(history, counties, latest)


def case_history_wide(spark: SparkSession, root: str) -> DataFrame:
    """Every county with four count columns per loaded day."""
    reports = _reports(spark, root)
    days = sorted(r[0] for r in loaded_days(reports).collect())
    if not days:
        raise NoReportsLoadedError("no daily case file could be read")
    counties = _counties(spark, root)
    return wide_history(county_day_history(reports, counties), counties, days, days[-1])


def publish_daily_update(spark: SparkSession, root: str, out: str | None = None,
                         run_date: date | None = None) -> DataFrame:
    """The daily update: write the dated wide history and replace the latest table.

    The history is kept under the run date, today unless given. Returns the
    latest table as stored.
    """
    out = out or output_path(spark, root, "daily_cases")
    write_snapshot(case_history_wide(spark, root), f"{out}/covid_19_county", run_date or date.today())
    write_layer(case_latest_snapshot(spark, root), f"{out}/covid_19_county_latest", keys=["geoid"])
    return spark.read.parquet(f"{out}/covid_19_county_latest")


def update_from_files(spark: SparkSession, landing: str, counties: DataFrame, out: str,
                      run_date: date | None = None) -> DataFrame:
    """The daily update from landed files: every day's file is read once, by its own header.

    Writes three tables under ``out``: the wide history of all loaded days, kept
    under the run date (today unless given); the latest table, which replaces
    the one before; and the files that could not be read, with the reason. Days
    without a readable file are skipped. Returns the latest table as stored.
    """
    reports = materialize(scan_daily_reports(spark, landing), "daily-reports")
    skipped = unreadable_files(reports)
    skipped.write.mode("overwrite").parquet(f"{out}/covid_19_skipped_files")
    for row in skipped.collect():
        log.warning("skipped %s: %s", row.source_file, row.problem)
    readable = readable_reports(reports)
    days = sorted(r[0] for r in loaded_days(readable).collect())
    if not days:
        raise NoReportsLoadedError(f"no daily case file could be read in {landing}")
    counties = counties.select("geoid", "name", "st_stusps")
    history = materialize(county_day_history(readable, counties), "daily-history")
    write_snapshot(wide_history(history, counties, days, days[-1]), f"{out}/covid_19_county", run_date or date.today())
    write_layer(latest_snapshot(history, counties, days[-1]), f"{out}/covid_19_county_latest", keys=["geoid"])
    return spark.read.parquet(f"{out}/covid_19_county_latest")


def county_case_trend(spark: SparkSession, root: str) -> DataFrame:
    """New cases per county and calendar day, with a seven-day average per 100,000 people.

    A county's calendar runs without a gap from its first report to the last
    report of any county. Days without a report repeat the count before them.
    """
    history = (county_day_history(_reports(spark, root), _counties(spark, root))
               .select("geoid", "report_date", "confirmed", F.lit(True).alias("reported")))
    last = history.agg(F.max("report_date")).first()[0]
    calendar = history.groupBy("geoid").agg(F.explode(
        F.sequence(F.min("report_date"), F.lit(last).cast("date"))).alias("report_date"))
    in_order = Window.partitionBy("geoid").orderBy("report_date")
    confirmed = F.last("confirmed", ignorenulls=True).over(in_order)
    days = (calendar.join(history, ["geoid", "report_date"], "left")
            .select("geoid", "report_date", F.coalesce("reported", F.lit(False)).alias("reported"),
                    confirmed.alias("confirmed")))
    count = F.col("confirmed")
    trend = days.withColumns({"new_confirmed": count - F.lag(count, 1).over(in_order),
                              "avg_new_7d": (count - F.lag(count, 7).over(in_order)) / 7})
    people = scan_table(spark, root, "county_profiles", ["geoid", "total_population_2018"])
    return (trend.join(people, "geoid", "left")
            .withColumn("avg_new_7d_per_100k", ratio("avg_new_7d", "total_population_2018", 100_000))
            .drop("total_population_2018"))


def skipped_report_days(spark: SparkSession, root: str) -> DataFrame:
    return skipped_days(scan_table(spark, root, "daily_reports", ["source_file"]))


def duplicate_report_keys(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_keys(_reports(spark, root))


def report_fips_padding(spark: SparkSession, root: str) -> DataFrame:
    return padding_misses(_reports(spark, root), _counties(spark, root))


def state_case_totals(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed cases per state on the last loaded day."""
    snap = case_latest_snapshot(spark, root)
    return snap.groupBy("st_stusps").agg(F.sum("confirm").alias("st_confirm"))


def county_case_rates(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed share of population and deaths share of confirmed, per county."""
    snap = case_latest_snapshot(spark, root).select("geoid", "confirm", "deaths")
    pop = scan_table(spark, root, "county_profiles", ["geoid", "total_population_2018"])
    return (snap.join(pop, "geoid", "left")
            .withColumn("confirm_pct", ratio("confirm", "total_population_2018", 100))
            .withColumn("death_pct", ratio("deaths", "confirm", 100)))
