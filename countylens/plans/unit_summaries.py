"""Distinct geographic units of any region, from stored county summaries.

A summary holds one sketch (a mergeable distinct count of fixed size) for each
kind of unit in a county. Sketches of several counties merge into those of
their metro area, state or nation without counting a shared unit twice, so
larger regions never read the block table again. New blocks are summarised on
their own and added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.plans.blocks import COUNTY_KEY, UNIT_IDS

METRO_KEY = "geoid_cbsa_id"
COUNTS = {name: column for name, column in UNIT_IDS.items() if column not in (COUNTY_KEY, METRO_KEY)}
NATION = "US"
# Base-2 logarithm of a sketch's size: 2**14 registers give a standard error of 0.8 %.
SKETCH_BITS = 14


def summarise_units(blocks: DataFrame) -> DataFrame:
    """One row for each county and metro area that blocks lie in, with a sketch for each kind of unit.

    Blocks without a county or metro area are summarised under null.
    """
    return blocks.groupBy(COUNTY_KEY, METRO_KEY).agg(*[
        F.hll_sketch_agg(F.col(column).cast("string"), SKETCH_BITS).alias(name) for name, column in COUNTS.items()])


def add_blocks(blocks: DataFrame, summaries: str) -> None:
    """Add the summaries of new blocks to those stored at ``summaries``.

    Blocks that were added before do no harm: they are counted once.
    """
    summarise_units(blocks).write.mode("append").parquet(summaries)


def count_region_units(summaries: DataFrame) -> DataFrame:
    """Distinct units of each metro area, each state and the nation, from summaries alone.

    ``level`` is metro, state or nation. Counts are within a few percent of the
    exact ones; small ones are exact.
    """
    regions = F.array(F.struct(F.lit("metro").alias("level"), F.col(METRO_KEY).alias("region")),
                      F.struct(F.lit("state").alias("level"), F.substring(COUNTY_KEY, 1, 2).alias("region")),
                      F.struct(F.lit("nation").alias("level"), F.lit(NATION).alias("region")))
    return (summaries.select(F.explode(regions).alias("r"), *COUNTS).where("r.region is not null")
            .groupBy("r.level", "r.region")
            .agg(*[F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name)), F.lit(0)).cast("long").alias(name)
                   for name in COUNTS]))


def region_units(spark: SparkSession, summaries: str) -> DataFrame:
    """The counts of :func:`count_region_units` for the summaries stored at ``summaries``."""
    return count_region_units(spark.read.parquet(summaries))
