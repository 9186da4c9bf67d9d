"""Incremental ingestion of daily case files gives the same history as the batch load."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from countylens.plans import cases
from countylens.streaming.daily_reports import run_daily_reports_stream

SCHEMA = ("source_file string, FIPS string, Confirmed long, Deaths long, Recovered long, "
          "Active long")

# Made-up report rows, one list per landing file. The 03-23 file lands after the
# 03-24 file; one code repeats within a day, one count is null, one code is no
# county, and 03-22 is sent again with higher counts after it was stored.
FILES = [
    ("03-22-2020.csv", [("01001", 1, 0, 0, 1), ("01003", 2, 0, 0, 2)]),
    ("03-24-2020.csv", [("01001", 5, 1, 0, 4), ("01001", 6, None, 0, 5),
                        ("99999", 7, 0, 0, 7)]),
    ("03-23-2020.csv", [("01001", 3, 0, None, 3), ("01003", 4, 1, 0, 3)]),
    ("03-25-2020.csv", [("01003", 8, 2, 1, 5)]),
    ("03-22-2020.csv", [("01001", 2, 0, 0, 2)]),
]


ARROW_SCHEMA = pa.schema([("source_file", pa.string()), ("FIPS", pa.string()),
                          ("Confirmed", pa.int64()), ("Deaths", pa.int64()),
                          ("Recovered", pa.int64()), ("Active", pa.int64())])


def _land(landing, files, first_stamp):
    """Write each file's rows as one Parquet file, stamped in landing order."""
    for i, (name, rows) in enumerate(files):
        path = os.path.join(landing, f"{first_stamp + i}-{name}.parquet")
        table = pa.Table.from_pylist([dict(zip(ARROW_SCHEMA.names, (name, *r))) for r in rows],
                                     schema=ARROW_SCHEMA)
        pq.write_table(table, path)
        os.utime(path, (first_stamp + i, first_stamp + i))


def _rows(df):
    return sorted(tuple(r) for r in df.select("geoid", "report_date", *cases.MEASURES.values())
                  .collect())


def test_stream_restarts_match_batch_load(spark, scratch):
    counties = spark.createDataFrame([("01001",), ("01003",)], "geoid string")
    landing, target, checkpoint = (os.path.join(scratch, n)
                                   for n in ("landing", "history", "checkpoint"))
    schema = spark.createDataFrame([], SCHEMA).schema
    os.makedirs(landing)
    _land(landing, FILES[:2], 1_000_000)
    run_daily_reports_stream(spark, landing, schema, counties, target, checkpoint)
    _land(landing, FILES[2:], 1_000_002)
    streamed = run_daily_reports_stream(spark, landing, schema, counties, target, checkpoint)

    everything = spark.createDataFrame([(n, *r) for n, rows in FILES for r in rows], SCHEMA)
    expected = _rows(cases.county_day_history(everything, counties))
    assert _rows(streamed) == expected
    assert len(expected) == 6

    # A run with no new file changes nothing.
    again = run_daily_reports_stream(spark, landing, schema, counties, target, checkpoint)
    assert _rows(again) == expected
    day24 = {r.geoid: r for r in again.where(F.col("report_date") == "2020-03-24").collect()}
    assert day24["01001"].confirmed == 6 and day24["01001"].deaths == 1
    day22 = {r.geoid: r.confirmed for r in again.where(F.col("report_date") == "2020-03-22")
             .collect()}
    assert day22 == {"01001": 2, "01003": 2}
