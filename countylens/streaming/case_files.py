"""A county case history kept right while daily CSV files land, with corrected editions.

Files land as ``<edition>/MM-dd-yyyy.csv``. A stream hands every new file over
once and remembers in its checkpoint which ones it has seen. Each file is read
by its own header. For every day the readable edition with the greatest number
counts, and it replaces an earlier one as a whole. The order in which files
land, and stops between them, therefore change nothing.

The history is stored by day. Each day also holds a row without a county that
names its edition, so that a later file can be compared with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countylens.plans.cases import MEASURES, county_day_history, dated_reports
from countylens.session import materialize
from countylens.sources.daily_files import (FILE_NAMES, empty_files, landed_files, parse_reports, readable_reports,
                                            unreadable_files)
from countylens.sources.sinks import write_day_partitions
from countylens.sources.tables import scan_stored

HISTORY_SCHEMA = ", ".join(["geoid string", "report_date date", *(f"{name} long" for name in MEASURES.values())])
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def newer_editions(reports: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Columns report_date and edition: days whose newest edition here is not older than the stored one.

    The same edition counts as newer, so a batch that runs again after a failure
    has the same result.
    """
    newest = reports.groupBy("report_date").agg(F.max("edition").alias("edition"))
    if stored is None:
        return newest
    known = stored.groupBy("report_date").agg(F.max("edition").alias("stored_edition"))
    return (newest.join(known, "report_date", "left")
            .where(F.col("stored_edition").isNull() | (F.col("edition") >= F.col("stored_edition")))
            .select("report_date", "edition"))


def merge_files(files: DataFrame, counties: DataFrame, target: str, skipped: str) -> None:
    """Merge landed files into the history at ``target``; list unreadable ones at ``skipped``."""
    reports = materialize(parse_reports(files), "landed-reports")
    unreadable_files(reports).write.mode("overwrite").parquet(skipped)
    editions = dated_reports(readable_reports(reports)).withColumn("edition", F.col("source_folder").try_cast("int"))
    spark = files.sparkSession
    # A batch holds few days. They are settled before the job that replaces them begins.
    days = materialize(newer_editions(editions.where("edition is not null"), scan_stored(spark, target)), "days")
    if days.isEmpty():
        return
    current = editions.drop("report_date").join(
        days.withColumn("source_file", F.date_format("report_date", "MM-dd-yyyy'.csv'")), ["source_file", "edition"])
    rows = county_day_history(current.drop("report_date"), counties).join(days, "report_date")
    marked = rows.unionByName(days, allowMissingColumns=True)
    write_day_partitions(marked.repartition("report_date"), target, "report_date")


def start_case_file_stream(spark: SparkSession, landing: str, counties: DataFrame, target: str, skipped: str,
                           checkpoint: str, files_per_batch: int = 64, available_now: bool = True) -> StreamingQuery:
    """Start merging the files that land under ``landing`` into the history at ``target``.

    With ``available_now`` the stream takes all files present and stops;
    otherwise it keeps listening.
    """
    counties = counties.select("geoid")
    files = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("pathGlobFilter", FILE_NAMES)
             .option("recursiveFileLookup", True).option("maxFilesPerTrigger", files_per_batch).load(landing))
    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: merge_files(batch, counties, target, f"{skipped}/batch={number}"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_case_file_stream(spark: SparkSession, landing: str, counties: DataFrame, target: str, skipped: str,
                         checkpoint: str, files_per_batch: int = 64) -> DataFrame:
    """Merge all files that are new to ``checkpoint``, stop, and return the history."""
    query = start_case_file_stream(spark, landing, counties, target, skipped, checkpoint, files_per_batch)
    query.awaitTermination()
    return case_history(spark, target)


def case_history(spark: SparkSession, target: str) -> DataFrame:
    """The stored history: one row for each county and report day; empty before the first readable file."""
    stored = scan_stored(spark, target)
    if stored is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return stored.where("geoid is not null").select("geoid", "report_date", *MEASURES.values())


def skipped_files(spark: SparkSession, landing: str, skipped: str) -> DataFrame:
    """All landed files that could not be read, empty ones included, and why."""
    return (spark.read.parquet(skipped).select("source_folder", "source_file", "problem")
            .unionByName(empty_files(landed_files(spark, landing))))
