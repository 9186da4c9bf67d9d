"""Hospital-need forecasts: newest release, peaks per state, checks.

A forecast table holds the rows of several releases; each row keeps the
archive member path it came from, and the release date is read from that
path. Peaks are one aggregate per location: ``max(struct(value, date))``
per measure, which skips nulls and resolves tied peaks to the latest date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from countylens.functions.expressions import parse_date, release_date_from_path
from countylens.operators.aggregates import mark_group_peaks, peak_by_group
from countylens.session import output_path
from countylens.sources.archives import archive_members, read_members
from countylens.sources.sinks import read_snapshot, write_snapshot
from countylens.sources.tables import FORECAST_COLUMNS, scan_table

# Forecast measures and the prefix of their output columns.
MEASURES = {
    "ICUbed_mean": "icu_bed",
    "allbed_mean": "allbed",
    "InvVen_mean": "inv_ven",
    "newICU_mean": "new_icu",
    "admis_mean": "admis",
    "icuover_mean": "icuover",
}
DATE_FORMAT = "yyyy-MM-dd"


# Columns of a forecast file inside a release archive.
MEMBER_SCHEMA = StructType([
    StructField("v1", LongType()), StructField("location_id", LongType()), StructField("location_name", StringType()),
    StructField("date", StringType()), *[StructField(m, DoubleType()) for m in MEASURES]])
MEMBER_NAME = "Hospitalization_all_locs.csv"


def _outputs() -> dict[str, tuple[str, str]]:
    return {m: (f"{p}_max_needed", f"{p}_max_date") for m, p in MEASURES.items()}


def peak_columns() -> list[str]:
    return ([f"{p}_max_date" for p in MEASURES.values()]
            + [f"{p}_max_needed" for p in MEASURES.values()])


def with_release(forecast: DataFrame) -> DataFrame:
    """Rows with ``release_date`` read from their path; unreadable paths dropped."""
    return (forecast.withColumn("release_date", release_date_from_path("release_path"))
            .where(F.col("release_date").isNotNull()))


def with_day(forecast: DataFrame) -> DataFrame:
    """Rows with their forecast ``day``; rows whose date does not parse dropped."""
    return (forecast.withColumn("day", parse_date("date", DATE_FORMAT))
            .where(F.col("day").isNotNull()))


def newest_release(forecast: DataFrame) -> DataFrame:
    """One row: the greatest release date and the (smallest) path having it."""
    releases = with_release(forecast).select("release_date", "release_path").distinct()
    return (releases.orderBy(F.col("release_date").desc(), F.col("release_path").asc())
            .limit(1))


def newest_release_date(forecast: DataFrame):
    row = with_release(forecast).agg(F.max("release_date")).first()
    return row[0]


def newest_rows(forecast: DataFrame, release_date) -> DataFrame:
    """Rows of every path whose release date is ``release_date``."""
    return with_release(forecast).where(F.col("release_date") == F.lit(release_date))


def load_newest_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest forecast among the release archives under ``path``, countries included.

    The release date is read from the folder inside the archive, so archives can
    have any name; only forecast files of the newest date are opened. Returns
    ``release_path`` (the file's path in its archive), ``release_date``, and the
    columns of the file with ``date`` as a date, null if it can't be read.
    """
    members = (archive_members(spark, path).where(F.element_at(F.split("member", "/"), -1) == MEMBER_NAME)
               .withColumn("release_date", release_date_from_path("member"))
               .where(F.col("release_date").isNotNull()))
    newest = members.agg(F.max("release_date")).first()[0]
    rows = read_members(members.where(F.col("release_date") == F.lit(newest)), MEMBER_SCHEMA)
    return rows.select(F.col("member").alias("release_path"), F.lit(newest).cast("date").alias("release_date"),
                       "v1", "location_id", "location_name", parse_date("date", DATE_FORMAT).alias("date"), *MEASURES)


def location_peaks(rows: DataFrame, keys=("location_name",)) -> DataFrame:
    """Peak value and latest peak date of each measure per location."""
    return peak_by_group(with_day(rows), list(keys), "day", _outputs())


def state_peaks(peaks: DataFrame, states: DataFrame, keys=()) -> DataFrame:
    """Keep locations named exactly like a state and having an ``icuover`` peak."""
    st = states.select("geoid_st", "name")
    joined = peaks.join(st, peaks["location_name"] == st["name"], "inner")
    return (joined.where(F.col("icuover_max_needed").isNotNull())
            .select(*keys, "geoid_st", "name", *peak_columns()))


def forecast_state_peaks(forecast: DataFrame, states: DataFrame, release_date) -> DataFrame:
    peaks = location_peaks(newest_rows(forecast, release_date))
    return state_peaks(peaks, states).withColumn("last_update", F.lit(release_date).cast("date"))


# -- jobs over the tables under ``root`` ---------------------------------------

def _forecast(spark, root):
    return scan_table(spark, root, "forecast_runs", FORECAST_COLUMNS)


def _states(spark, root):
    return scan_table(spark, root, "state_areas", ["geoid_st", "name"])


def forecast_latest_release(spark: SparkSession, root: str) -> DataFrame:
    return newest_release(_forecast(spark, root))


def forecast_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Peak need and date per state and measure from the newest release."""
    forecast = _forecast(spark, root)
    return forecast_state_peaks(forecast, _states(spark, root), newest_release_date(forecast))


def publish_forecast_peaks(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the peaks as a snapshot dated by the release and read that snapshot back."""
    target = target or output_path(spark, root, "forecast_peaks")
    forecast = _forecast(spark, root)
    release = newest_release_date(forecast)
    write_snapshot(forecast_state_peaks(forecast, _states(spark, root), release), target,
                   release, "release_date")
    return read_snapshot(spark, target, release, "release_date")


def forecast_peaks_by_release(spark: SparkSession, root: str) -> DataFrame:
    """Peaks per state for every release, in one aggregate keyed by release date."""
    rows = with_release(_forecast(spark, root))
    peaks = location_peaks(rows, ("release_date", "location_name"))
    return state_peaks(peaks, _states(spark, root), keys=("release_date",))


def forecast_peak_marks(spark: SparkSession, root: str) -> DataFrame:
    """Every newest-release row, with each measure's value and date kept only at its peak."""
    forecast = _forecast(spark, root)
    rows = with_day(newest_rows(forecast, newest_release_date(forecast)))
    marked = mark_group_peaks(rows, ["location_name"], "day", _outputs())
    return marked.select("location_name", F.col("day").alias("date"), *peak_columns())


def forecast_unmatched_locations(spark: SparkSession, root: str) -> DataFrame:
    """Newest-release locations that match no state name."""
    forecast = _forecast(spark, root)
    rows = newest_rows(forecast, newest_release_date(forecast))
    counts = rows.groupBy("location_name").agg(F.count(F.lit(1)).alias("row_count"))
    states = _states(spark, root)
    return counts.join(states, counts["location_name"] == states["name"], "left_anti")


def forecast_release_members(spark: SparkSession, root: str) -> DataFrame:
    """Inventory of archive members: release date, rows, locations and day range."""
    rows = (_forecast(spark, root)
            .withColumn("day", parse_date("date", DATE_FORMAT)))
    return (rows.groupBy("release_path")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("location_name").alias("location_count"),
                 F.min("day").alias("first_date"), F.max("day").alias("last_date"),
                 F.count(F.when(F.col("day").isNull(), F.lit(1))).alias("unreadable_dates"))
            .withColumn("release_date", release_date_from_path("release_path"))
            .select("release_path", "release_date", "row_count", "location_count",
                    "first_date", "last_date", "unreadable_dates"))
