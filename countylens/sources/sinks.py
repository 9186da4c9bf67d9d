"""Writers: whole-table replacement, dated snapshots, day partitions, exports.

All writers go through the DataFrame writer, so the work is spread over the
cluster and each file is committed by Spark's output committer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.session import materialize


class KeyViolationError(ValueError):
    """A table breaks its primary key and must not be written."""


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are null or appear in more than one row.

    One row per offending key with its ``row_count``. Grouping treats nulls
    as equal, so all rows with a null key form one group.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"),
                                  F.max(null_key).alias("has_null"))
            .where((F.col("row_count") > 1) | F.col("has_null"))
            .drop("has_null"))


def check_primary_key(df: DataFrame, keys: list[str]) -> None:
    """Raise if ``keys`` are not unique and non-null in ``df``."""
    bad = key_violations(df, keys).limit(5).collect()
    if bad:
        raise KeyViolationError(f"primary key {keys} violated, e.g. {bad}")


def write_layer(df: DataFrame, path: str, keys: list[str] | None = None,
                table: str | None = None) -> None:
    """Replace the table at ``path`` (and catalog table ``table``, if named).

    With ``keys`` the frame is computed once into the shared work folder and
    its primary key checked there; nothing is published on a violation. The
    catalog table is a view of the same files.
    """
    if keys:
        df = materialize(df, "unchecked")
        check_primary_key(df, keys)
    df.write.mode("overwrite").parquet(path)
    if table:
        spark = df.sparkSession
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path, "parquet")


def publish_table(df: DataFrame, name: str, folder: str, keys: list[str] | None = None) -> DataFrame:
    """Replace the catalog table ``name`` in one step, and return it.

    Each version is written to a folder of its own under ``folder``. Only when it
    is complete and its ``keys`` are unique and not null does the catalog point
    to it, so readers always see a whole table, and a job that stops early
    leaves the old one in place. Earlier versions stay in their folders; queries
    that began with them can finish.
    """
    spark = df.sparkSession
    version = f"{folder}/version={uuid.uuid4().hex}"
    df.write.parquet(version)
    if keys:
        check_primary_key(spark.read.parquet(version), keys)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{version}`")
    return spark.table(name)


def write_day_partitions(df: DataFrame, path: str, date_col: str) -> None:
    """Write ``df`` partitioned by ``date_col``, replacing only those dates.

    Dynamic partition overwrite leaves every date the frame does not hold
    untouched, so reloading some days never rewrites the others.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(date_col).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def write_snapshot(df: DataFrame, path: str, snapshot_date, date_col: str = "snapshot_date") -> None:
    """Keep a dated copy: write ``df`` as the partition ``snapshot_date``."""
    dated = df.withColumn(date_col, F.lit(snapshot_date).cast("date"))
    write_day_partitions(dated, path, date_col)


def read_snapshot(spark: SparkSession, path: str, snapshot_date,
                  date_col: str = "snapshot_date") -> DataFrame:
    """Read back one dated copy written by :func:`write_snapshot`."""
    return (spark.read.parquet(path)
            .where(F.col(date_col) == F.lit(snapshot_date).cast("date"))
            .drop(date_col))


def write_csv(df: DataFrame, path: str) -> None:
    """Export as headed CSV text without row names (one file per task)."""
    df.write.mode("overwrite").option("header", True).csv(path)
