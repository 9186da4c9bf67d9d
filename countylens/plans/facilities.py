"""Hospitals, drive-time areas and health workers placed in counties.

Hospital capacity and beds in reach are reduced to one row per county before
they are joined to anything else, and the spatial joins run as grid-cell
equi-joins (:mod:`countylens.operators.spatial`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.functions.expressions import usable_coordinates
from countylens.operators.aggregates import concat_ordered, strict_median, strict_sum
from countylens.operators.frames import filter_categories
from countylens.operators.spatial import assign_points, join_meeting_areas, join_points_in_areas
from countylens.sources.tables import scan_table

# Hospital types counted in county capacity.
CAPACITY_TYPES = ["Critical Access Hospital", "VA Hospital", "Short Term Acute Care Hospital"]
# Drive-time areas counted as beds in reach: these types, when open.
REACH_TYPES = ["CRITICAL ACCESS", "GENERAL ACUTE CARE"]
REACH_STATUS = "OPEN"
# Bed count meaning "unknown" in the drive-time areas.
UNKNOWN_BEDS = -999


def located(df: DataFrame, lon: str, lat: str) -> DataFrame:
    """Rows whose coordinates are usable for routing and overlays."""
    return df.where(usable_coordinates(lon, lat))


def capacity_hospitals(hospitals: DataFrame) -> DataFrame:
    return filter_categories(hospitals, {"hospital_t": CAPACITY_TYPES})


def reach_areas(areas: DataFrame) -> DataFrame:
    return filter_categories(areas, {"type": REACH_TYPES, "status": [REACH_STATUS]})


def hospital_county_pairs(hospitals: DataFrame, counties: DataFrame) -> DataFrame:
    """Each capacity hospital with every county containing it; null geoid when none."""
    pts = (capacity_hospitals(hospitals)
           .select("objectid", F.col("geom.x").alias("hx"), F.col("geom.y").alias("hy")))
    return assign_points(pts, "objectid", "hx", "hy", counties, "geoid")


def unplaced(hospitals: DataFrame, pairs: DataFrame) -> DataFrame:
    """Capacity hospitals in no county, with the reason."""
    placed = pairs.where(F.col("geoid").isNotNull()).select("objectid")
    lost = capacity_hospitals(hospitals).select("objectid", "geom").join(placed, "objectid",
                                                                         "left_anti")
    return lost.select("objectid", F.when(F.col("geom").isNull(), "no point")
                       .otherwise("outside").alias("reason"))


def capacity_by_county(hospitals: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count, names, bed totals and median utilisation per county (null-key group kept)."""
    rows = pairs.join(hospitals.select("objectid", "hospital_n", "num_licens", "num_staffe",
                                       "num_icu_be", "bed_utiliz", "potential"),
                      "objectid", "inner")
    return rows.groupBy("geoid").agg(
        F.count_distinct("objectid").alias("hospital_count"),
        concat_ordered("hospital_n", "objectid").alias("hospitals_name"),
        strict_sum("num_licens").alias("total_licensed_bed"),
        strict_sum("num_staffe").alias("total_staffed_bed"),
        strict_sum("num_icu_be").alias("total_icu_bed"),
        strict_median("bed_utiliz").alias("median_bed_utiliz"),
        strict_sum("potential").alias("potential_increase_beds"))


def area_county_pairs(areas: DataFrame, counties: DataFrame) -> DataFrame:
    """Open acute and critical access drive areas with every county they meet."""
    return join_meeting_areas(reach_areas(areas).select("catchment_id", "geom"), "catchment_id",
                              counties.select("geoid", "geom"), "geoid")


def beds_by_county(areas: DataFrame, counties: DataFrame, pairs: DataFrame) -> DataFrame:
    """Names and total beds of the drive areas meeting each county; nulls when none."""
    rows = pairs.join(areas.select("catchment_id", "name", "beds"), "catchment_id", "inner")
    per_county = rows.groupBy("geoid").agg(
        concat_ordered("name", "catchment_id").alias("hospitals_name_40_mins"),
        F.sum(F.when(F.col("beds") == UNKNOWN_BEDS, F.lit(0)).otherwise(F.col("beds")))
        .alias("total_estimated_bed_40_mins"))
    return counties.select("geoid").join(per_county, "geoid", "left")


def staff_by_county(providers: DataFrame, counties: DataFrame) -> DataFrame:
    """Distinct health workers with a usable location inside each county (0 when none)."""
    pts = located(providers, "lon", "lat").select("npi", "lon", "lat").distinct()
    pairs = join_points_in_areas(pts, "npi", "lon", "lat", counties, "geoid")
    counts = pairs.groupBy("geoid").agg(F.count_distinct("npi").alias("total_staff"))
    return (counties.select("geoid").join(counts, "geoid", "left")
            .fillna(0, subset=["total_staff"]))


# -- jobs over the tables under ``root`` ---------------------------------------

def _hospitals(spark, root):
    return scan_table(spark, root, "hospital_beds")


def _county_shapes(spark, root):
    return scan_table(spark, root, "county_areas", ["geoid", "geom"])


def _areas(spark, root):
    return scan_table(spark, root, "drive_areas", ["catchment_id", "name", "type", "status",
                                                   "beds", "geom"])


def located_hospitals(spark: SparkSession, root: str) -> DataFrame:
    return located(_hospitals(spark, root), "longitude", "latitude").select(
        "objectid", "hospital_n", "hospital_t", "longitude", "latitude")


def located_providers(spark: SparkSession, root: str) -> DataFrame:
    return located(scan_table(spark, root, "provider_points", ["npi", "taxonomy", "lon", "lat"]),
                   "lon", "lat")


def hospitals_in_counties(spark: SparkSession, root: str) -> DataFrame:
    return hospital_county_pairs(_hospitals(spark, root), _county_shapes(spark, root))


def unplaced_hospitals(spark: SparkSession, root: str) -> DataFrame:
    hospitals = _hospitals(spark, root)
    return unplaced(hospitals, hospital_county_pairs(hospitals, _county_shapes(spark, root)))


def hospital_capacity(spark: SparkSession, root: str) -> DataFrame:
    hospitals = _hospitals(spark, root)
    pairs = hospital_county_pairs(hospitals, _county_shapes(spark, root))
    return capacity_by_county(hospitals, pairs)


def catchment_county_pairs(spark: SparkSession, root: str) -> DataFrame:
    return area_county_pairs(_areas(spark, root), _county_shapes(spark, root))


def beds_in_reach(spark: SparkSession, root: str) -> DataFrame:
    areas, counties = _areas(spark, root), _county_shapes(spark, root)
    return beds_by_county(areas, counties, area_county_pairs(areas, counties))


def county_staff_counts(spark: SparkSession, root: str) -> DataFrame:
    return staff_by_county(scan_table(spark, root, "provider_points", ["npi", "lon", "lat"]),
                           _county_shapes(spark, root))
