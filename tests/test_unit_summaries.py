"""Merged unit counts against exact ones, and safe replacement of published tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from countylens.operators.aggregates import approx_distinct_counts
from countylens.plans import blocks as B
from countylens.plans.unit_summaries import COUNTS, add_blocks, region_units
from countylens.sources.sinks import KeyViolationError, publish_table
from countylens.sources.tables import scan_table


def exact(blocks, level, region):
    return {(level, r.region): r for r in blocks.withColumn("region", region).where("region is not null")
            .groupBy("region").agg(*[F.count_distinct(c).alias(n) for n, c in COUNTS.items()]).collect()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_merged_counts_are_close(spark, data_dir, scratch, which):
    blocks = scan_table(spark, f"{data_dir}/{which}", "census_blocks")
    # Batches overlap, and counties are spread over several of them.
    for k in range(3):
        add_blocks(blocks.where(F.pmod(F.xxhash64("geoid"), F.lit(4)).isin(k, k + 1)), f"{scratch}/summaries")
    found = {(r.level, r.region): r for r in region_units(spark, f"{scratch}/summaries").collect()}
    expected = (exact(blocks, "metro", F.col("geoid_cbsa_id")) | exact(blocks, "state", F.substring("geoid_co", 1, 2))
                | exact(blocks, "nation", F.lit("US")))
    assert set(found) == set(expected) and len(expected) > 3
    for region, row in expected.items():
        for name in COUNTS:
            allowed = 0 if row[name] < 2 else math.ceil(0.05 * row[name])
            assert abs(found[region][name] - row[name]) <= allowed


def test_a_failed_job_leaves_the_published_table(spark, scratch):
    good = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    assert publish_table(good, "made_up_table", scratch, ["k"]).count() == 2
    reader = spark.table("made_up_table")
    with pytest.raises(KeyViolationError):
        publish_table(good.union(good), "made_up_table", scratch, ["k"])
    broken = good.withColumn("v", F.raise_error(F.lit("stopped while writing")).cast("long"))
    with pytest.raises(Exception, match="stopped while writing"):
        publish_table(broken, "made_up_table", scratch, ["k"])
    assert spark.table("made_up_table").count() == 2
    wider = good.withColumn("w", F.lit(1)).limit(1)
    assert publish_table(wider, "made_up_table", scratch, ["k"]).columns == ["k", "v", "w"]
    # A query that began with the old version can finish.
    assert reader.count() == 2


def test_county_rollup_is_published(spark, small_root, scratch):
    published = B.publish_county_rollup(spark, small_root, "made_up_rollup", scratch)
    assert len(published.columns) == 261 and published.count() == spark.table("made_up_rollup").count() > 0


def test_estimates_count_empty_text_and_no_value(spark):
    rows = [("x", "", None), ("x", None, None), ("y", "a", None), ("y", "b", 7), ("y", "b", 7)]
    found = approx_distinct_counts(spark.createDataFrame(rows, "k string, a string, b long"), ["k"],
                                   {"n_a": "a", "n_b": "b"}).collect()
    assert {(r.k, r.n_a, r.n_b) for r in found} == {("x", 1, 0), ("y", 2, 1)}


def test_estimates_of_many_keys_hold_few_sketches(spark):
    """Tasks that hold a full-size sketch for each key and column need hundreds of megabytes here."""
    many = spark.range(20_000).selectExpr("id AS k", *[f"id + {n} AS c{n}" for n in range(9)])
    found = approx_distinct_counts(many, ["k"], {f"n{n}": f"c{n}" for n in range(9)})
    assert "ObjectHashAggregate" in found._jdf.queryExecution().executedPlan().toString()
    assert found.where(" AND ".join(f"n{n} = 1" for n in range(9))).count() == 20_000
