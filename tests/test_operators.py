"""Edge cases of the operators on small rows built here (nulls, ties, sentinels, borders)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from countylens.functions import expressions as X
from countylens.operators import aggregates as A
from countylens.operators.ranking import Rank, percentile_scores, rescale_scores
from countylens.operators.spatial import join_meeting_areas, join_points_in_areas
from countylens.plans import blocks, cases, health
from countylens.sources.sinks import KeyViolationError, check_primary_key, key_violations

POINT = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
AREA = ArrayType(ArrayType(ArrayType(POINT)))


def one(df):
    return df.collect()[0]


def test_clean_names():
    assert X.clean_names(["ICU_bed_max_date", "newICU_max_date", "deaths_03-22-2020",
                          "InvVen_max_date"]) == ["icu_bed_max_date", "new_icu_max_date",
                                                  "deaths_03_22_2020", "inv_ven_max_date"]


def test_usable_coordinates(spark):
    df = spark.createDataFrame([(0.5, 40.0), (-90.0, 0.0), (None, 40.0), (0.51, 40.0),
                                (-0.5, 40.0)], "lon double, lat double")
    kept = df.where(X.usable_coordinates("lon", "lat")).collect()
    assert [(r.lon, r.lat) for r in kept] == [(0.51, 40.0)]


def test_rounding_and_ratios(spark):
    df = spark.createDataFrame([(2.5, 3.5, 1.015, 0, 0, 500.0, 100000, 1000000)],
                               "a double, b double, c double, d long, e long, need double, "
                               "pop long, sp long")
    r = one(df.select(X.round_half_even("a").alias("a"), X.round_half_even("b").alias("b"),
                      X.round_half_even("c", 2).alias("c"), X.ratio("d", "e", 100).alias("r"),
                      X.allocate_by_share("need", "pop", "sp").alias("s")))
    assert (r.a, r.b, r.c, r.r) == (2.0, 4.0, 1.01, None)
    assert r.s == pytest.approx(5.0)


def test_label_bands(spark):
    df = spark.createDataFrame([(20,), (21,), (80,), (81,), (None,)], "s int")
    got = [r.l for r in df.select(X.label_bands("s").alias("l")).collect()]
    assert got == ["Very Low", "Low", "High", "Very High", None]


def test_file_and_release_dates(spark):
    df = spark.createDataFrame([("03-22-2020.csv", "2020_04_07.06.all/a.csv"),
                                ("notes.csv", "misc/a.csv"),
                                ("13-40-2020.csv", "2020_04_01/a.csv")], "f string, p string")
    got = df.select(X.report_date_from_file("f").alias("d"),
                    X.release_date_from_path("p").alias("r")).collect()
    assert [r.d for r in got] == [dt.date(2020, 3, 22), None, None]
    assert [r.r for r in got] == [dt.date(2020, 4, 7), None, dt.date(2020, 4, 1)]


def test_key_violations(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    bad = {r.k: r.row_count for r in key_violations(df, ["k"]).collect()}
    assert bad == {"a": 2, None: 1}
    with pytest.raises(KeyViolationError):
        check_primary_key(df, ["k"])


def test_filtered_sums_and_extremes(spark):
    rows = [("c", 1, 10, 25.0, 4.0), ("c", None, 5, 24.0, 0.0), ("c", 0, 2, None, None)]
    df = spark.createDataFrame(rows, "k string, flag int, pop long, down double, up double")
    r = one(df.groupBy("k").agg(
        *A.split_sums("pop", F.col("flag") == 1, F.col("flag") == 0, "rural", "non_rural"),
        A.sum_where("cov25", "pop", F.col("down") >= 25),
        A.weighted_sum("w", "down", "pop"),
        A.max_of("mx", "up"), A.min_positive("mn", "up")))
    assert (r.rural, r.non_rural, r.cov25, r.w, r.mx, r.mn) == (10, 2, 10, 370.0, 4.0, 4.0)
    zeros = spark.createDataFrame([("c", 0.0), ("c", 0.0)], "k string, up double")
    z = one(zeros.groupBy("k").agg(A.max_of("mx", "up"), A.min_positive("mn", "up")))
    assert (z.mx, z.mn) == (0.0, None)


def test_distinct_counts_skip_nulls_and_repeats(spark):
    df = spark.createDataFrame([("c", "a", None), ("c", "a", None), ("c", "b", None),
                                ("d", None, None)], "k string, u string, v string")
    got = {r.k: (r.u_count, r.v_count) for r in
           A.distinct_counts(df, ["k"], {"u_count": "u", "v_count": "v"}).collect()}
    assert got == {"c": (2, 0), "d": (0, 0)}


def test_peaks_skip_nulls_and_take_latest_tie(spark):
    rows = [("x", dt.date(2020, 1, d), v) for d, v in [(1, 3.0), (2, 9.0), (3, 9.0), (4, None)]]
    rows += [("z", dt.date(2020, 1, 1), None)]
    df = spark.createDataFrame(rows, "loc string, day date, m double")
    got = {r.loc: (r.m_max, r.m_date) for r in
           A.peak_by_group(df, ["loc"], "day", {"m": ("m_max", "m_date")}).collect()}
    assert got == {"x": (9.0, dt.date(2020, 1, 3)), "z": (None, None)}


def test_strict_aggregates_and_ordered_names(spark):
    df = spark.createDataFrame([("c", 2, "b", 10, 0.5), ("c", 1, "a", 20, 0.7),
                                ("d", 1, "a", 10, 0.1), ("d", 2, None, None, 0.3)],
                               "k string, id long, n string, beds long, u double")
    got = {r.k: (r.names, r.total, r.med) for r in df.groupBy("k").agg(
        A.concat_ordered("n", "id").alias("names"), A.strict_sum("beds").alias("total"),
        A.strict_median("u").alias("med")).collect()}
    assert got["c"] == ("a, b", 30, pytest.approx(0.6))
    assert got["d"][:2] == (None, None)


def test_collapse_max_per_column(spark):
    df = spark.createDataFrame([("k", 5, 1), ("k", 3, 2)], "k string, a int, b int")
    r = one(A.collapse_max(df, ["k"], ["a", "b"]))
    assert (r.a, r.b) == (5, 2)


@pytest.mark.parametrize("ranges", [1, 4])
def test_percentile_buckets(spark, ranges):
    df = spark.createDataFrame([(f"g{i:02d}", float(i)) for i in range(10)], "g string, v double")
    specs = {"p": Rank("v")}
    sql_rule = percentile_scores(df, "g", specs, buckets=4, ranges=ranges)
    spread = percentile_scores(df, "g", specs, buckets=4, method="spread",
                               ranges=ranges)
    assert [r.p for r in sql_rule.orderBy("g").collect()] == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]
    assert [r.p for r in spread.orderBy("g").collect()] == [1, 1, 1, 2, 2, 3, 3, 3, 4, 4]


@pytest.mark.parametrize("ranges", [1, 5])
def test_percentile_ties_and_nulls(spark, ranges):
    df = spark.createDataFrame([(f"g{i}", 7.0) for i in range(5)] + [("g9", None)],
                               "g string, v double")
    sql_rule = percentile_scores(df, "g", {"p": Rank("v", descending=True)},
                                 ranges=ranges)
    spread = percentile_scores(df, "g", {"p": Rank("v")}, method="spread",
                               ranges=ranges)
    assert [r.p for r in sql_rule.orderBy("g").collect()] == [1, 2, 3, 4, 5, None]
    assert [r.p for r in spread.orderBy("g").collect()] == [1, 21, 41, 61, 81, None]


def test_multi_range_ranking_equals_single_range(spark):
    rows = [(f"k{i:04d}", float((i * 37) % 11) if i % 13 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, v double")
    specs = {"a": Rank("v"), "b": Rank("v", descending=True)}
    one_range = {r.k: (r.a, r.b) for r in percentile_scores(df, "k", specs).collect()}
    many = {r.k: (r.a, r.b) for r in
            percentile_scores(df, "k", specs, ranges=12).collect()}
    assert one_range == many


def test_rescale(spark):
    df = spark.createDataFrame([("a", 0.0, 7.0), ("b", 1.0, 7.0), ("c", 2.0, None),
                                ("d", 3.0, 7.0)], "k string, x double, y double")
    out = rescale_scores(df, {"rx": Rank("x"), "ry": Rank("y"), "nx": Rank("x", True)})
    got = {r.k: (r.rx, r.ry, r.nx) for r in out.collect()}
    assert got == {"a": (0, 50, 100), "b": (33, 50, 66), "c": (66, None, 33), "d": (100, 50, 0)}


def square(x0, y0, side):
    return [[{"x": x0, "y": y0}, {"x": x0 + side, "y": y0}, {"x": x0 + side, "y": y0 + side},
             {"x": x0, "y": y0 + side}, {"x": x0, "y": y0}]]


def test_points_in_areas_borders_and_holes(spark):
    holed = square(0.0, 0.0, 1.0) + [[{"x": 0.25, "y": 0.25}, {"x": 0.75, "y": 0.25},
                                      {"x": 0.75, "y": 0.75}, {"x": 0.25, "y": 0.75},
                                      {"x": 0.25, "y": 0.25}]]
    areas = spark.createDataFrame([("A", [holed]), ("B", [square(1.0, 0.0, 1.0)])],
                                  StructType([StructField("geoid", StringType()),
                                              StructField("geom", AREA)]))
    pts = spark.createDataFrame([(1, 1.0, 0.5), (2, 0.5, 0.5), (3, 5.0, 5.0), (4, 0.25, 0.5),
                                 (5, None, 0.5), (6, 2.0, 1.0)], "id long, x double, y double")
    for cell in (0.25, 1.0):
        got = {tuple(r) for r in join_points_in_areas(pts, "id", "x", "y", areas, "geoid",
                                                      cell=cell).collect()}
        assert got == {(1, "A"), (1, "B"), (4, "A"), (6, "B")}


def test_meeting_areas(spark):
    schema = StructType([StructField("k", StringType()), StructField("geom", AREA)])
    counties = spark.createDataFrame([("C", [square(0.0, 0.0, 1.0)])], schema)
    cross = [[{"x": -0.5, "y": 0.4}, {"x": 1.5, "y": 0.4}, {"x": 1.5, "y": 0.6},
              {"x": -0.5, "y": 0.6}, {"x": -0.5, "y": 0.4}]]
    box_only = [[{"x": 1.2, "y": 0.9}, {"x": 1.9, "y": 1.9}, {"x": 0.9, "y": 1.2},
                 {"x": 1.2, "y": 0.9}]]
    areas = spark.createDataFrame([("corner", [square(1.0, 1.0, 0.5)]),
                                   ("inside", [square(0.25, 0.25, 0.25)]),
                                   ("cross", [cross]), ("box_only", [box_only]),
                                   ("far", [square(5.0, 5.0, 1.0)])],
                                  StructType([StructField("a", StringType()),
                                              StructField("geom", AREA)]))
    for cell in (0.3, 2.0):
        got = {r.a for r in join_meeting_areas(areas, "a", counties, "k", cell=cell).collect()}
        assert got == {"corner", "inside", "cross"}


def _dijkstra(edges, start, limit):
    """Plain shortest times from ``start`` over usable edges (time above 0), within ``limit``."""
    import heapq
    best_edge = {}
    for a, b, m in edges:
        if m is not None and m > 0:
            best_edge[(a, b)] = min(m, best_edge.get((a, b), m))
    out = {a: [] for a, _ in best_edge}
    for (a, b), m in best_edge.items():
        out[a].append((b, m))
    dist, heap = {start: 0.0}, [(0.0, start)]
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist[u]:
            continue
        for v, m in out.get(u, []):
            nd = d + m
            if nd <= limit and nd < dist.get(v, float("inf")):
                dist[v] = nd
                heapq.heappush(heap, (nd, v))
    return dist


def test_impute_sentinel_mean(spark):
    df = spark.createDataFrame([(0.25,), (0.75,), (-999.0,), (None,)], "v double")
    with_sentinel = [r.v for r in health.impute_sentinel_mean(df, "v").collect()]
    clean = [r.v for r in health.impute_sentinel_mean(df, "v", include_sentinel=False).collect()]
    assert with_sentinel[2] == pytest.approx(-332.6666667) and with_sentinel[3] is None
    assert clean[2] == pytest.approx(0.5)


def test_latest_snapshot_nulls_for_absent_county(spark):
    reports = spark.createDataFrame(
        [("03-22-2020.csv", "01001", 5, 1, 0, 4), ("03-22-2020.csv", "01003", 2, 0, 0, 2),
         ("03-23-2020.csv", "01003", 3, 0, 0, 3), ("03-23-2020.csv", "01003", 4, None, 0, 3)],
        "source_file string, FIPS string, Confirmed long, Deaths long, Recovered long, "
        "Active long")
    counties = spark.createDataFrame([("01001", "A", "AL"), ("01003", "B", "AL")],
                                     "geoid string, name string, st_stusps string")
    latest = cases.latest_day(reports)
    snap = {r.geoid: r for r in cases.latest_snapshot(
        cases.county_day_history(reports, counties), counties, latest).collect()}
    assert latest == dt.date(2020, 3, 23)
    assert snap["01001"].confirm is None and snap["01003"].confirm == 4
    assert snap["01003"].deaths == 0


def test_no_report_file_fails(spark, scratch):
    reports = spark.createDataFrame([("readme.txt", "01001", 1, 0, 0, 1)],
                                    "source_file string, FIPS string, Confirmed long, "
                                    "Deaths long, Recovered long, Active long")
    counties = spark.createDataFrame([("01001",)], "geoid string")
    with pytest.raises(cases.NoReportsLoadedError):
        cases.load_daily_cases(reports, counties, scratch + "/history")


def test_rerun_replaces_only_loaded_days(spark, scratch):
    schema = ("source_file string, FIPS string, Confirmed long, Deaths long, Recovered long, "
              "Active long")
    counties = spark.createDataFrame([("01001",)], "geoid string")
    target = scratch + "/history"
    first = spark.createDataFrame([("03-22-2020.csv", "01001", 1, 0, 0, 1),
                                   ("03-23-2020.csv", "01001", 2, 0, 0, 2)], schema)
    cases.load_daily_cases(first, counties, target)
    fix = spark.createDataFrame([("03-23-2020.csv", "01001", 9, 0, 0, 9)], schema)
    out = {r.report_date: r.confirmed for r in cases.load_daily_cases(fix, counties, target)
           .collect()}
    assert out == {dt.date(2020, 3, 22): 1, dt.date(2020, 3, 23): 9}


def test_county_rollup_columns(spark, small_root):
    out = blocks.county_block_rollup(spark, small_root)
    assert len(out.columns) == 261 and len(set(out.columns)) == 261
    assert out.columns[0] == "geoid_co"
    assert "lodes_ed_bachelor_high_2017" in out.columns and "lodes__all_jobs_2012" in out.columns
    assert "f477_maxadup_diff__14dec_18dec_popsum" in out.columns
    check_primary_key(out, ["geoid_co"])


def test_reproject_mercator(spark):
    from countylens.functions.geometry import reproject_area, reproject_point
    df = spark.createDataFrame([((0.0, 0.0), [[[(6378137.0 * 3.141592653589793, 0.0)]]])],
                               StructType([StructField("p", POINT), StructField("a", AREA)]))
    r = one(df.select(reproject_point("p", 3857).alias("p"), reproject_area("a", 3857).alias("a"),
                      reproject_point("p", 4326).alias("same")))
    assert (r.p.x, r.p.y) == (0.0, 0.0) and r.a[0][0][0].x == pytest.approx(180.0)
    with pytest.raises(ValueError):
        reproject_point("p", 2263)


def test_frame_operators(spark):
    from countylens.operators import frames as Fr
    df = spark.createDataFrame([("a", 1, -999, None, "x"), (None, 2, 5, 3, "y")],
                               "Key string, Confirmed_1 long, beds long, staff long, name string")
    assert Fr.select_matching(df, ["Key"], prefixes=["confirmed"], suffixes=["AME"]).columns == \
        ["Key", "Confirmed_1", "name"]
    assert Fr.clean_column_names(df).columns[:2] == ["key", "confirmed_1"]
    filled = Fr.fill_missing(df, ["staff"]).collect()
    assert [r.staff for r in filled] == [0, 3]
    sent = Fr.fill_missing(df, ["beds", "staff"], 0, sentinel=-999).collect()
    assert [(r.beds, r.staff) for r in sent] == [(0, None), (5, 3)]
    right = spark.createDataFrame([(None, "n"), ("a", "m")], "k string, name string")
    joined = Fr.left_lookup(df, right, {"Key": "k"}).orderBy("Confirmed_1").collect()
    assert [r.name_y for r in joined] == ["m", "n"]
    assert Fr.filter_categories(df, {"name": ["x"]}).count() == 1
    done = spark.createDataFrame([("a",)], "Key string")
    assert Fr.pending(df.where("Key is not null"), done, "Key").count() == 0
    assert Fr.append_rows(df, df).count() == 4
    assert Fr.select_columns(df, ["name"], rename={"name": "n"}, drop=["beds"]).columns == \
        ["n", "Key", "Confirmed_1", "staff"]


def test_group_peaks_are_marked_on_every_tied_row(spark):
    df = spark.createDataFrame(
        [("a", 1, 2.0), ("a", 2, 5.0), ("a", 3, 5.0), ("b", 1, None), (None, 1, 3.0), (None, 2, 1.0)],
        "g string, day int, v double")
    got = A.mark_group_peaks(df, ["g"], "day", {"v": ("peak", "peak_day")})
    assert sorted(map(tuple, got.select("g", "day", "peak", "peak_day").collect()), key=str) == sorted(
        [("a", 1, None, None), ("a", 2, 5.0, 2), ("a", 3, 5.0, 3), ("b", 1, None, None),
         (None, 1, 3.0, 1), (None, 2, None, None)], key=str)
