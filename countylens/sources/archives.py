"""CSV members read straight from release archives (zip files).

Archives are opened where they lie: the directory at the end of an archive
names its members, so each task reads only the member it is given, and that in
pieces. Neither an archive nor a member has to fit into memory. Paths are
anything ``pyarrow.fs`` opens: local folders, s3://, gs://, hdfs://.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.csv as pacsv
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PIECE_BYTES = 1 << 22


def open_archive(path: str) -> zipfile.ZipFile:
    store, inner = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return zipfile.ZipFile(store.open_input_file(inner))


def archive_members(spark: SparkSession, path: str) -> DataFrame:
    """Columns archive, member and size: all files inside the ``.zip`` archives under ``path``."""
    def read_directory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                with open_archive(archive) as opened:
                    found = [(archive, m.filename, m.file_size) for m in opened.infolist() if not m.is_dir()]
                yield pa.RecordBatch.from_pylist([dict(zip(("archive", "member", "size"), m)) for m in found],
                                                 pa.schema([("archive", pa.string()), ("member", pa.string()),
                                                            ("size", pa.int64())]))

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    # A path with a single slash after its scheme, as Spark writes local ones, is no complete address.
    address = F.regexp_replace("path", "^file:/+", "file:///")
    return archives.select(address.alias("archive")).mapInArrow(
        read_directory, "archive string, member string, size long")


def read_members(members: DataFrame, schema: StructType) -> DataFrame:
    """Rows of the headed CSV files that ``members`` names by archive and member.

    Columns are found by name; a column that a file lacks is null, as are empty
    text and text that doesn't convert to the declared type. ``member`` is the
    path of the row's file inside its archive.
    """
    names = schema.names

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, member in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_archive(archive) as opened, opened.open(member) as file:
                    for rows in pacsv.open_csv(
                            file, pacsv.ReadOptions(use_threads=False, block_size=PIECE_BYTES),
                            pacsv.ParseOptions(newlines_in_values=True),
                            pacsv.ConvertOptions(column_types={n: pa.string() for n in names}, include_columns=names,
                                                 include_missing_columns=True, null_values=[""],
                                                 strings_can_be_null=True)):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([member] * len(rows), pa.string()), *rows.columns], ["member", *names])

    members = members.select("archive", "member")
    # A task for each member: their rows are tiny, so Spark would otherwise put all into one.
    found = members.repartition(max(1, members.count())).mapInArrow(
        read, ", ".join(["member string", *(f"`{name}` string" for name in names)]))
    return found.select("member", *[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])
