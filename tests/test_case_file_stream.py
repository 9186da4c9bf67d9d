"""Daily files and their corrected editions end in one history, however they land."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from countylens.streaming.case_files import run_case_file_stream, skipped_files

# Made-up case files in two header forms. The second edition of 03-23 lacks a county,
# the third of 03-22 is broken, and that of 03-24 is empty.
FILES = {
    "1/03-22-2020.csv": "FIPS,Confirmed,Deaths,Recovered,Active\n01001,90,9,9,9\n01003,90,9,9,9\n",
    "2/03-22-2020.csv": "FIPS,Confirmed,Deaths,Recovered,Active\n01001,1,0,0,1\n01001,2,,0,0\n",
    "3/03-22-2020.csv": "Confirmed of what\n5\n",
    "1/03-23-2020.csv": "FIPS,Confirmed,Deaths\n01001,5,1\n01003,6,1\n",
    "2/03-23-2020.csv": "Deaths,Rate,Confirmed,FIPS\n2,0.5,7,01003\n",
    "1/03-24-2020.csv": "FIPS,Confirmed\n01003,8\n",
    "2/03-24-2020.csv": "FIPS,Confirmed\n99999,8\n",
    "3/03-24-2020.csv": "",
    "10/03-25-2020.csv": "FIPS,Confirmed\n01001,10\n",
    "9/03-25-2020.csv": "FIPS,Confirmed\n01001,9\n",
    "1/notes.csv": "FIPS,Confirmed\n01001,1000\n",
}
EXPECTED = [("01001", dt.date(2020, 3, 22), 2, 0, 0, 1), ("01001", dt.date(2020, 3, 25), 10, None, None, None),
            ("01003", dt.date(2020, 3, 23), 7, 2, None, None)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_landing_order_and_stops_change_nothing(spark, scratch, seed):
    counties = spark.createDataFrame([("01001",), ("01003",)], "geoid string")
    names = sorted(FILES)
    random.Random(seed).shuffle(names)
    landing, *places = (f"{scratch}/{name}" for name in ("landing", "history", "skipped", "checkpoint"))
    for part in (names[:4], names[4:7], names[7:]):
        for name in part:
            os.makedirs(os.path.dirname(f"{landing}/{name}"), exist_ok=True)
            with open(f"{landing}/{name}", "w") as file:
                file.write(FILES[name])
        found = run_case_file_stream(spark, landing, counties, *places, files_per_batch=seed)
    assert sorted(map(tuple, found.collect())) == EXPECTED
    again = run_case_file_stream(spark, landing, counties, *places)
    assert sorted(map(tuple, again.collect())) == EXPECTED
    skipped = skipped_files(spark, landing, places[1]).collect()
    assert {(r.source_folder, r.source_file) for r in skipped} == {("3", "03-22-2020.csv"), ("3", "03-24-2020.csv")}
