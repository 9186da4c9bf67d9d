"""Jobs compared row for row with their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from countylens.plans import blocks, cases, facilities, forecast, health, scores, sql
from tests.conftest import bag

JOBS = {
    "block_population_rollup": blocks.block_population_rollup,
    "block_unit_counts": blocks.block_unit_counts,
    "block_eligibility_rollup": blocks.block_eligibility_rollup,
    "block_college_rollup": blocks.block_college_rollup,
    "block_facility_counts": blocks.block_facility_counts,
    "broadband_rural_slice": blocks.broadband_rural_slice,
    "cbsa_block_rollup": blocks.cbsa_block_rollup,
    "state_block_rollup": blocks.state_block_rollup,
    "block_key_check": blocks.block_key_check,
    "skipped_report_days": cases.skipped_report_days,
    "duplicate_report_keys": cases.duplicate_report_keys,
    "report_fips_padding": cases.report_fips_padding,
    "daily_case_load": cases.daily_case_load,
    "case_latest_snapshot": cases.case_latest_snapshot,
    "state_case_totals": cases.state_case_totals,
    "county_case_rates": cases.county_case_rates,
    "forecast_latest_release": forecast.forecast_latest_release,
    "forecast_release_members": forecast.forecast_release_members,
    "forecast_unmatched_locations": forecast.forecast_unmatched_locations,
    "forecast_peaks": forecast.forecast_peaks,
    "located_hospitals": facilities.located_hospitals,
    "located_providers": facilities.located_providers,
    "svi_imputed": health.svi_imputed,
    "county_lookup_gaps": health.county_lookup_gaps,
    "density_percentiles": scores.density_percentiles,
}

TABLES = ["census_blocks", "daily_reports", "county_areas", "county_profiles", "svi_scores",
          "forecast_runs", "state_areas", "hospital_beds", "provider_points"]


def duck(root: str, query: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    cur = con.execute(query)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def test_every_reference_has_a_job():
    assert set(sql.names()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, which):
    root = os.path.join(data_dir, which)
    cols, expected = duck(root, sql.reference_sql(name))
    got = JOBS[name](spark, root)
    assert set(cols) <= set(got.columns), f"{name}: columns {cols} vs {got.columns}"
    assert bag(got.collect(), cols) == bag(expected, cols)
