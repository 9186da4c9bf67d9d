"""Jobs that publish tables leave one current output, however often they run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from countylens.plans import cases, scores
from countylens.session import materialize, output_path
from countylens.sources.tables import scan_stored
from countylens.streaming.daily_reports import merge_into_history


def test_published_scores_are_replaced_in_files_and_catalog(spark, small_root):
    first = scores.published_scores(spark, small_root).count()
    assert scores.published_scores(spark, small_root).count() == first > 0
    assert spark.table(scores.PUBLIC_TABLE).count() == first
    states = scores.state_score_averages(spark, small_root).count()
    exported = spark.read.option("header", True).csv(output_path(spark, small_root, "state_preparedness_csv"))
    assert exported.count() == states > 0


def test_daily_update_keeps_dated_history(spark, small_root, scratch):
    for day in (1, 2, 2):
        latest = cases.publish_daily_update(spark, small_root, scratch, dt.date(2020, 9, day))
    counties = spark.read.parquet(f"{small_root}/county_areas.parquet").count()
    assert latest.count() == counties
    assert spark.read.parquet(f"{scratch}/covid_19_county").count() == 2 * counties


def test_case_trend_adds_up(spark, small_root):
    rows = cases.county_case_trend(spark, small_root).collect()
    by_county = {}
    for row in sorted(rows, key=lambda r: r.report_date):
        by_county.setdefault(row.geoid, []).append(row)
    last = max(r.report_date for r in rows)
    for days in by_county.values():
        assert [d.report_date for d in days] == [days[0].report_date + dt.timedelta(k) for k in range(len(days))]
        assert days[-1].report_date == last and days[0].reported and days[0].new_confirmed is None
        assert sum(d.new_confirmed for d in days[1:]) == days[-1].confirmed - days[0].confirmed
        for k, day in enumerate(days):
            assert day.avg_new_7d == (None if k < 7 else (day.confirmed - days[k - 7].confirmed) / 7)


def test_no_days_are_skipped_before_the_span(spark):
    early = spark.createDataFrame([("03-19-2020.csv",)], "source_file string")
    assert cases.skipped_days(early).count() == 0


def test_a_differing_history_is_an_error_and_stays(spark, scratch):
    assert scan_stored(spark, f"{scratch}/nothing") is None
    target = f"{scratch}/history"
    stored = spark.createDataFrame([("01001", dt.date(2020, 3, 22), 5)], "geoid string, report_date date, confirmed long")
    stored.write.partitionBy("report_date").parquet(target)
    batch = spark.createDataFrame([("03-22-2020.csv", "01003", 1, 1, 1, 1)],
                                  "source_file string, FIPS string, Confirmed long, Deaths long, Recovered long, Active long")
    with pytest.raises(AnalysisException):
        merge_into_history(batch, spark.createDataFrame([("01003",)], "geoid string"), target)
    assert spark.read.parquet(target).count() == 1


def test_large_rows_are_stored_few_to_a_file(spark):
    stored = materialize(spark.range(0, 10, 1, 1), "large-rows", rows_per_file=4)
    files = stored.groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in files) == [2, 4, 4]
