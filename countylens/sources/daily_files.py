"""Daily case files as they land: one headed CSV file ``MM-dd-yyyy.csv`` per report day.

Files gain, lose and reorder columns over time, so every file is read by its
own header. One scan hands each file whole to one task (a file holds a single
day), and batch loads and streams use the same reader.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Declared columns of a daily case file that jobs use. FIPS is text so that leading zeros survive.
REPORT_SCHEMA = StructType([
    StructField("FIPS", StringType()),
    StructField("Confirmed", LongType()),
    StructField("Deaths", LongType()),
    StructField("Recovered", LongType()),
    StructField("Active", LongType()),
])
# A file without these columns can't be a daily case file.
REQUIRED = ("FIPS", "Confirmed")
FILE_NAMES = "[0-9][0-9]-[0-9][0-9]-[0-9][0-9][0-9][0-9].csv"


class UnreadableFileError(ValueError):
    """A landed file is no daily case file."""


def read_report(content: bytes, names: list[str]) -> pa.Table:
    """The named columns of one file as text; columns that it lacks are null."""
    header = next(csv.reader(io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="")), [])
    missing = [name for name in REQUIRED if name not in header]
    if missing:
        raise UnreadableFileError(f"the header has no column {', '.join(missing)}")
    return pacsv.read_csv(
        io.BytesIO(content), pacsv.ReadOptions(use_threads=False), pacsv.ParseOptions(newlines_in_values=True),
        pacsv.ConvertOptions(column_types={name: pa.string() for name in names}, include_columns=names,
                             include_missing_columns=True, null_values=[""], strings_can_be_null=True))


def parse_reports(files: DataFrame, schema: StructType = REPORT_SCHEMA) -> DataFrame:
    """Rows of daily case files given as ``path`` and ``content``, by the names in each file's header.

    Returns the columns of ``schema``, ``source_file`` and ``source_folder`` (the
    names of the file and of the folder that holds it) and ``problem``. A file
    that can't be read gives one row that says why in ``problem``; no row of it
    is used. A file without rows gives one row of nulls, so that its day counts
    as loaded. Counts that aren't numbers are null.
    """
    names = schema.names
    text = ", ".join([f"`{name}` string" for name in names] + ["path string", "problem string"])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = pa.table({name: pa.nulls(1, pa.string()) for name in names})
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                problem = None
                try:
                    rows = read_report(content.as_py(), names)
                except (UnreadableFileError, UnicodeDecodeError, csv.Error, pa.ArrowInvalid) as error:
                    rows, problem = none, str(error)
                rows = rows if len(rows) else none
                yield from (rows.append_column("path", pa.array([path] * len(rows), pa.string()))
                            .append_column("problem", pa.array([problem] * len(rows), pa.string())).to_batches())

    folders = F.split("path", "/")
    values = [F.coalesce(F.col(f.name).try_cast("long"), F.col(f.name).try_cast("double").try_cast("long"))
              if f.dataType == LongType() else F.col(f.name).try_cast(f.dataType) for f in schema.fields]
    return (files.select("path", "content").mapInArrow(parse, text)
            .select(*[value.alias(name) for name, value in zip(names, values)],
                    F.try_element_at(folders, F.lit(-1)).alias("source_file"),
                    F.try_element_at(folders, F.lit(-2)).alias("source_folder"), "problem"))


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """The daily case files in ``path`` and its folders, whole; files with other names are ignored."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", FILE_NAMES)
            .option("recursiveFileLookup", True).load(path))


def empty_files(files: DataFrame) -> DataFrame:
    """Files of no bytes, as :func:`unreadable_files` lists them.

    Spark lists such files but hands none of them to a task.
    """
    listed = [tuple(unquote(path).split("/")[-2:]) for path in files.inputFiles()]
    parts = F.split("path", "/")
    read = files.select(F.try_element_at(parts, F.lit(-2)).alias("source_folder"),
                        F.try_element_at(parts, F.lit(-1)).alias("source_file"))
    return (files.sparkSession.createDataFrame(listed, "source_folder string, source_file string")
            .join(read, ["source_folder", "source_file"], "left_anti")
            .withColumn("problem", F.lit("the file is empty")))


def scan_daily_reports(spark: SparkSession, path: str, schema: StructType = REPORT_SCHEMA) -> DataFrame:
    """Rows of all daily case files under ``path``, as :func:`parse_reports` returns them."""
    files = landed_files(spark, path)
    return parse_reports(files, schema).unionByName(empty_files(files), allowMissingColumns=True)


def unreadable_files(reports: DataFrame) -> DataFrame:
    """Files that were skipped, and why: columns source_folder, source_file and problem."""
    return reports.where(F.col("problem").isNotNull()).select("source_folder", "source_file", "problem")


def readable_reports(reports: DataFrame) -> DataFrame:
    return reports.where(F.col("problem").isNull()).drop("problem")
