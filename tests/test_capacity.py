"""Hospital capacity, beds in reach and bed shortage on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from countylens.plans import facilities, shortage

POINT = "struct<x:double,y:double>"
AREA = f"array<array<array<{POINT}>>>"


def box(x, y, side=1.0):
    return [[[(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]]]


@pytest.fixture()
def counties(spark):
    # Made up: two counties of state 01 side by side, one of state 02 to their right.
    return spark.createDataFrame([("01001", "01", box(0.0, 0.0)), ("01003", "01", box(1.0, 0.0)),
                                  ("02001", "02", box(2.0, 0.0))], f"geoid string, geoid_st string, geom {AREA}")


@pytest.fixture()
def hospitals(spark):
    acute, veterans = "Short Term Acute Care Hospital", "VA Hospital"
    rows = [(1, "Inner", acute, 10, 8, 4, 0.5, 2, (0.5, 0.5)), (2, "Edge of a county", veterans, 20, 9, 6, 0.7, 3, (1.0, 0.5)),
            (3, "Edge of a state", acute, 30, 7, None, 0.9, 1, (2.0, 0.5)), (4, "Children", "Childrens Hospital", 9, 9, 9, 0.1, 9, (0.5, 0.5)),
            (5, "Offshore", acute, 5, 5, 5, 0.5, 5, (9.0, 9.0)), (6, "No place", acute, 1, 1, 1, 0.1, 1, None)]
    return spark.createDataFrame(rows, "objectid long, hospital_n string, hospital_t string, num_licens long, num_staffe long,"
                                       f" num_icu_be long, bed_utiliz double, potential long, geom {POINT}")


def test_capacity_of_counties(hospitals, counties):
    pairs = facilities.hospital_county_pairs(hospitals, counties)
    found = {r.geoid: tuple(r)[1:] for r in facilities.capacity_by_county(hospitals, pairs).collect()}
    assert found == {
        "01001": (2, "Inner, Edge of a county", 30, 17, 10, 0.6, 5),
        "01003": (2, "Edge of a county, Edge of a state", 50, 16, None, pytest.approx(0.8), 4),
        "02001": (1, "Edge of a state", 30, 7, None, 0.9, 1),
        None: (2, "Offshore, No place", 6, 6, 6, 0.3, 6)}
    lost = {r.objectid: r.reason for r in facilities.unplaced(hospitals, pairs).collect()}
    assert lost == {5: "outside", 6: "no point"}


def test_beds_in_reach_of_counties(spark, counties):
    areas = spark.createDataFrame(
        [(1, "Wide", "GENERAL ACUTE CARE", "OPEN", 100, box(0.5, 0.2, 1.0)), (2, "Unknown", "CRITICAL ACCESS", "OPEN", -999, box(0.1, 0.1, 0.2)),
         (3, "Closed", "CRITICAL ACCESS", "CLOSED", 50, box(2.1, 0.1, 0.2)), (4, "Other", "PSYCHIATRIC", "OPEN", 50, box(2.1, 0.1, 0.2))],
        f"catchment_id long, name string, type string, status string, beds long, geom {AREA}")
    pairs = facilities.area_county_pairs(areas, counties)
    assert {(r.catchment_id, r.geoid) for r in pairs.collect()} == {(1, "01001"), (1, "01003"), (2, "01001")}
    found = {r.geoid: (r.hospitals_name_40_mins, r.total_estimated_bed_40_mins)
             for r in facilities.beds_by_county(areas, counties, pairs).collect()}
    assert found == {"01001": ("Wide, Unknown", 100), "01003": ("Wide", 100), "02001": (None, None)}


def test_shortage_of_states(spark, hospitals, counties):
    beds = shortage.icu_beds_by_state(hospitals, counties)
    assert {r.geoid_st: r.icu_beds for r in beds.collect()} == {"01": 10, "02": 0}
    states = spark.createDataFrame([("01", "Alpha"), ("02", "Beta"), ("03", "Gamma"), ("04", "Delta")], "geoid_st string, name string")
    need = [("Alpha", "2020-04-01", 10.0), ("Alpha", "2020-04-02", 12.5), ("Alpha", "2020-04-02", 11.0), ("Alpha", "2020-04-04", 11.0),
            ("Alpha", "4/9/2020", 99.0), ("Beta", "2020-04-01", 0.0), ("Gamma", "2020-04-03", 2.0), ("Delta", "2020-04-03", None),
            ("alpha", "2020-04-03", 50.0)]
    forecast = spark.createDataFrame(need, "location_name string, date string, ICUbed_mean double")
    april = [None, *(dt.date(2020, 4, d) for d in range(1, 5))]
    assert {tuple(r) for r in shortage.icu_shortage(forecast, states, beds).collect()} == {
        ("01", "Alpha", 10, 2, april[2], april[4], 2.5), ("02", "Beta", 0, 0, None, None, 0.0),
        ("03", "Gamma", 0, 1, april[3], april[3], 2.0)}
