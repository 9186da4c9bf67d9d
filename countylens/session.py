"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution (runtime
# broadcast choice, partition coalescing, skew splitting) and ANSI arithmetic.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "countylens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and jobs that must materialise an
    intermediate table write it there, so that the files survive the loss of
    an executor. The folder must be set by the cluster; a session that runs in
    a single process makes one where none is set.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    master = spark.sparkContext.master
    if not root and (master == "local" or master.startswith("local[")):
        # One process does all the work, so its own folder is shared by every task.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="countylens-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the cluster before running iterative or materialising jobs")
    return root.rstrip("/")


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/countylens-{label}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession) -> str:
    """Where jobs write their published tables unless given a target.

    ``countylens.output.dir`` wins; otherwise a folder beside the checkpoints.
    """
    root = spark.conf.get("countylens.output.dir", None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_root(spark)}/countylens-output"


def output_path(spark: SparkSession, root: str, name: str) -> str:
    """The stable folder of output ``name`` for the input tables under ``root``.

    Running a job again finds and replaces its earlier output there. Without
    ``countylens.output.dir`` each input folder has outputs of its own.
    """
    if spark.conf.get("countylens.output.dir", None):
        return f"{output_root(spark)}/{name}"
    return f"{output_root(spark)}/{uuid.uuid5(uuid.NAMESPACE_URL, root).hex[:12]}/{name}"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def store(df, path: str, rows_per_file: int = 0):
    """Write ``df`` as Parquet at ``path`` and read it back.

    Tasks hold many rows in memory before they write them and after they read
    them, but never those of two files. So ``rows_per_file`` (0: any number)
    bounds the memory that very large rows take.

    This cuts the lineage like a checkpoint, but ``df`` is computed once
    (an eager checkpoint of an unpersisted frame computes it twice: once to
    count, once to write), and the columnar files are cheaper to write and
    to scan, with column pruning and filter pushdown on the read.
    """
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df, label: str = "table", rows_per_file: int = 0):
    """Cut the lineage of ``df`` by writing it to a fresh folder under the checkpoint root.

    Used where a costly intermediate is read by several later jobs (for
    example the county health table, which every score reads). The files
    live in the shared checkpoint folder, so losing an executor does not
    force the spatial joins and lookups to run again.
    """
    return store(df, work_path(df.sparkSession, label), rows_per_file)
