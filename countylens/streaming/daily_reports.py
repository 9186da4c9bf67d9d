"""Incremental ingestion of daily case files into the county-day history.

A Structured Streaming file source lists the landing folder, hands each new
file to one micro-batch (oldest first) and records what it has processed in
the query's checkpoint folder, so a stopped query resumes without losing or
repeating a file. Each micro-batch is reduced to county-day maxima and merged
with the stored rows of the days it touches; only those day partitions are
rewritten. A file that arrives late (after files of later days) therefore
rewrites only its own day. Taking maxima is idempotent, so a micro-batch
replayed after a failure leaves the same result.

No watermark or state store is needed: the state is the stored history
itself, one partition per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.storagelevel import StorageLevel

from countylens.plans.cases import MEASURES, county_day_history
from countylens.sources.sinks import write_day_partitions
from countylens.sources.tables import scan_stored


def merge_into_history(batch: DataFrame, counties: DataFrame, target: str) -> None:
    """Merge one batch of report rows into the day-partitioned history at ``target``."""
    spark = batch.sparkSession
    # Read twice (for the days it touches and for the merge): kept for the batch.
    fresh = county_day_history(batch, counties).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = [r[0] for r in fresh.select("report_date").distinct().collect()]
        if not days:
            return
        stored = scan_stored(spark, target)
        combined = fresh if stored is None else (
            stored.where(F.col("report_date").isin(days))
            .select("geoid", "report_date", *MEASURES.values()).unionByName(fresh))
        merged = (combined.groupBy("geoid", "report_date")
                  .agg(*[F.max(m).alias(m) for m in MEASURES.values()]))
        # The stored days are read and rewritten by one job. That is safe because
        # the writer replaces partitions dynamically: new files go to a staging
        # folder and each day's folder is swapped in only when the job commits,
        # after every read has finished. One task writes each day.
        write_day_partitions(merged.repartition("report_date"), target, "report_date")
    finally:
        fresh.unpersist()


def start_daily_reports_stream(spark: SparkSession, landing: str, schema: StructType,
                               counties: DataFrame, target: str, checkpoint: str,
                               fmt: str = "parquet", files_per_batch: int = 1,
                               available_now: bool = True) -> StreamingQuery:
    """Start the ingestion of files landing under ``landing`` into ``target``.

    ``schema`` is declared, never inferred. With ``available_now`` the query
    processes every file present and stops; otherwise it keeps listening.
    """
    reader = (spark.readStream.schema(schema).format(fmt)
              .option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", False))
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False)
    stream = reader.load(landing)
    if "source_file" not in stream.columns:
        stream = stream.withColumn("source_file", F.col("_metadata.file_name"))
    counties = counties.select("geoid")
    writer = (stream.writeStream
              .foreachBatch(lambda batch, _batch_id: merge_into_history(batch, counties, target))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_daily_reports_stream(spark: SparkSession, landing: str, schema: StructType,
                             counties: DataFrame, target: str, checkpoint: str,
                             fmt: str = "parquet", files_per_batch: int = 1) -> DataFrame:
    """Process every file present in ``landing`` that is new to ``checkpoint``, then stop."""
    query = start_daily_reports_stream(spark, landing, schema, counties, target, checkpoint, fmt,
                                       files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(target)
