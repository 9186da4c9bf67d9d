"""Readers for the input tables.

Every table is a Parquet file ``<root>/<name>.parquet``. Readers select only
the columns a job needs so that the scan reads nothing else (column pruning
reaches the Parquet reader), and check that required columns are present.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from countylens.session import table_path


class MissingColumnsError(ValueError):
    """A table lacks columns a job requires."""


def require_columns(df: DataFrame, columns, table: str = "input") -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {missing}")


def scan_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` under ``root``, keeping ``columns`` if given.

    Floating point ``NaN`` is turned into null on entry: NaN sorts above
    every number and cannot be cast to an integer, so it would corrupt ranks
    and maxima downstream.
    """
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        require_columns(df, columns, name)
        df = df.select(*columns)
    fixes = {f.name: F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
             for f in df.schema.fields
             if isinstance(f.dataType, (DoubleType, FloatType))}
    return df.withColumns(fixes) if fixes else df


def scan_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """Read what a job stored under ``path`` before, or None if there is no such path.

    Any other problem with the stored files is an error, never an empty table.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


# Columns each job reads from the county tables.
COUNTY_COLUMNS = ["geoid", "geoid_st", "name", "namelsad", "st_stusps", "lat", "lon",
                  "land_sqmi", "geom"]
PROFILE_COLUMNS = ["geoid", "total_population_2018", "population_65_over_2018",
                   "population_85_over_2018",
                   "pop_over_65_not_covered_by_health_insurance_pct_2018",
                   "unemployed_pct_2018", "under_poverty_level_pct_2018",
                   "capita_income_past_12_months_2018", "total_staff", "total_staff_dt"]
SVI_COLUMNS = ["FIPS", "EP_NOVEH", "EP_MUNIT", "EP_DISABL", "RPL_THEME1", "RPL_THEMES"]
HOSPITAL_COLUMNS = ["objectid", "hospital_n", "hospital_t", "num_licens", "num_staffe",
                    "num_icu_be", "bed_utiliz", "potential", "longitude", "latitude", "geom"]
DRIVE_AREA_COLUMNS = ["catchment_id", "name", "type", "status", "beds", "geom"]
REPORT_COLUMNS = ["source_file", "FIPS", "Confirmed", "Deaths", "Recovered", "Active"]
FORECAST_COLUMNS = ["release_path", "location_name", "date", "ICUbed_mean", "allbed_mean",
                    "InvVen_mean", "newICU_mean", "admis_mean", "icuover_mean"]
