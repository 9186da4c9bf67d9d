"""Landed daily case files: each is read by its own header, and broken ones are skipped."""

from __future__ import annotations

import datetime as dt

import pytest

from countylens.plans import cases
from countylens.sources.daily_files import readable_reports, scan_daily_reports, unreadable_files

# Made-up case files: headers differ in order and width, one is wider than all others,
# one has a byte order mark, quoted names with line ends and counts written as decimals.
FILES = {
    "03-22-2020.csv": b'FIPS,Admin2,Confirmed,Deaths,Recovered,Active,Combined_Key\n'
                      b'01001,Autauga,5,1,0,4,"Autauga, Alabama, US"\n01003,Baldwin,2,0,0,2,x\n',
    "03-24-2020.csv": b'Deaths,Rate,Confirmed,FIPS,Combined_Key\n2,0.5,9,01001,"Autauga, Alabama, US"\n'
                      b'3,0.1,,6001,"Alameda, California, US"\n1,0.1,11,01001,again\n',
    "03-25-2020.csv": ",".join([f"extra{k}" for k in range(57)] + ["FIPS", "Deaths", "Confirmed"]).encode()
                      + b"\n" + b"x," * 57 + b"01001,2,9\n",
    "03-26-2020.csv": '﻿FIPS,Name,Confirmed,Active\n01003,"Two\nlines",12.0,many\n'.encode(),
    "03-27-2020.csv": b"FIPS,Confirmed\n",
    "03-28-2020.csv": b"01001,2,9\n",
    "03-29-2020.csv": b"",
    "03-30-2020.csv": b"FIPS,Confirmed\n01001,1\n01003,2,3,4\n",
    "03-31-2020.csv": b"FIPS,Name,Confirmed\n01001,\xff\xfe,1\n",
    "readme.txt": b"not a report", "notes.csv": b"FIPS,Confirmed\n01001,99\n",
}


@pytest.fixture()
def landing(scratch):
    for name, content in FILES.items():
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(content)
    return scratch


def test_files_are_read_by_name(spark, landing):
    reports = scan_daily_reports(spark, landing)
    rows = sorted(tuple(r) for r in readable_reports(reports).select(
        "source_file", "FIPS", "Confirmed", "Deaths", "Recovered", "Active").fillna("", "FIPS").collect())
    assert rows == sorted([
        ("03-22-2020.csv", "01001", 5, 1, 0, 4), ("03-22-2020.csv", "01003", 2, 0, 0, 2),
        ("03-24-2020.csv", "01001", 9, 2, None, None), ("03-24-2020.csv", "6001", None, 3, None, None),
        ("03-24-2020.csv", "01001", 11, 1, None, None), ("03-25-2020.csv", "01001", 9, 2, None, None),
        ("03-26-2020.csv", "01003", 12, None, None, None), ("03-27-2020.csv", "", None, None, None, None)])
    skipped = {r.source_file: r.problem for r in unreadable_files(reports).collect()}
    assert set(skipped) == {f"03-{d}-2020.csv" for d in (28, 29, 30, 31)} and all(skipped.values())


def test_update_writes_history_latest_and_skipped_files(spark, landing, scratch):
    counties = spark.createDataFrame([("01001", "Autauga", "AL"), ("01003", "Baldwin", "AL"), ("06001", "Alameda", "CA")],
                                     "geoid string, name string, st_stusps string")
    out = f"{scratch}/out"
    for day in (1, 2):
        latest = cases.update_from_files(spark, landing, counties, out, dt.date(2020, 4, day))
    # The last readable file has no rows, so no county has counts on its day.
    assert {(r.geoid, r.latest_update, r.confirm) for r in latest.collect()} == {
        (g, dt.date(2020, 3, 27), None) for g in ("01001", "01003", "06001")}
    history = spark.read.parquet(f"{out}/covid_19_county")
    assert history.count() == 6
    row = history.where("geoid = '01001' and snapshot_date = '2020-04-02'").first()
    assert [row[f"confirmed_03_{d}_2020"] for d in (22, 24, 25, 26, 27)] == [5, 11, 9, None, None]
    assert row.deaths_03_24_2020 == 2 and "confirmed_03_28_2020" not in history.columns
    assert spark.read.parquet(f"{out}/covid_19_skipped_files").count() == 4


def test_update_without_a_readable_file_fails(spark, scratch):
    with open(f"{scratch}/03-22-2020.csv", "w") as file:
        file.write("no,header\n")
    counties = spark.createDataFrame([], "geoid string, name string, st_stusps string")
    with pytest.raises(cases.NoReportsLoadedError):
        cases.update_from_files(spark, scratch, counties, f"{scratch}/out")
