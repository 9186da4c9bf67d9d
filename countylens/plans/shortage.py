"""Forecast need for intensive care compared with the beds of each state's hospitals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.plans.facilities import hospital_county_pairs
from countylens.plans.forecast import newest_release_date, newest_rows, with_day
from countylens.sources.tables import FORECAST_COLUMNS, scan_table


def icu_beds_by_state(hospitals: DataFrame, counties: DataFrame) -> DataFrame:
    """``(geoid_st, icu_beds)``: beds of the hospitals in each state's counties, unknown numbers as 0.

    A hospital on a border inside a state counts once, one on the border of two
    states once in each.
    """
    placed = (hospital_county_pairs(hospitals, counties.select("geoid", "geom"))
              .join(counties.select("geoid", "geoid_st"), "geoid").select("objectid", "geoid_st").distinct())
    return (placed.join(hospitals.select("objectid", "num_icu_be"), "objectid")
            .groupBy("geoid_st").agg(F.sum(F.coalesce("num_icu_be", F.lit(0))).alias("icu_beds")))


def icu_shortage(forecast: DataFrame, states: DataFrame, beds: DataFrame) -> DataFrame:
    """When and by how much each state's need exceeds its beds, in the rows of one forecast release.

    The need of a state is that of the location with its exact name: the
    greatest known value of each day. States without any need are left out.
    """
    need = (with_day(forecast).groupBy(F.col("location_name").alias("name"), "day")
            .agg(F.max("ICUbed_mean").alias("need")).where("need is not null"))
    known = states.select("geoid_st", "name").join(beds, "geoid_st", "left").fillna(0, subset=["icu_beds"])
    short = F.col("need") > F.col("icu_beds")
    day = F.when(short, F.col("day"))
    return (known.join(need, "name").groupBy("geoid_st", "name", "icu_beds")
            .agg(F.count(day).alias("shortage_days"), F.min(day).alias("first_shortage_date"),
                 F.max(day).alias("last_shortage_date"),
                 F.max(F.when(short, F.col("need") - F.col("icu_beds")).otherwise(F.lit(0.0))).alias("max_shortage")))


def state_icu_shortage(spark: SparkSession, root: str) -> DataFrame:
    """Shortage of intensive-care beds per state under the newest forecast."""
    forecast = scan_table(spark, root, "forecast_runs", FORECAST_COLUMNS)
    beds = icu_beds_by_state(scan_table(spark, root, "hospital_beds"),
                             scan_table(spark, root, "county_areas", ["geoid", "geoid_st", "geom"]))
    return icu_shortage(newest_rows(forecast, newest_release_date(forecast)),
                        scan_table(spark, root, "state_areas", ["geoid_st", "name"]), beds)
