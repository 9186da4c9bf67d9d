"""The scoring chain, checked against reference SQL run over the same county health table."""

from __future__ import annotations

import os

import duckdb
import pytest

from countylens.plans import scores
from countylens.sources.tables import scan_table
from tests.conftest import bag


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_index_matches_reference_sql(spark, data_dir, scratch, which):
    root = os.path.join(data_dir, which)
    run = scores.ScoreRun(spark, root)
    health_path = os.path.join(scratch, "county_health")
    run.health_table.write.parquet(health_path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW county_health AS SELECT * FROM read_parquet('{health_path}/*.parquet')")
    con.execute(f"CREATE VIEW state_areas AS SELECT * FROM "
                f"read_parquet('{os.path.join(root, 'state_areas.parquet')}')")
    cur = con.execute(scores.INDEX_FROM_HEALTH_SQL)
    cols = [d[0] for d in cur.description]
    expected = [dict(zip(cols, r)) for r in cur.fetchall()]
    got = run.index.collect()
    assert len(got) == len(expected)
    assert bag(got, cols) == bag(expected, cols)


def test_published_and_summaries(spark, small_root):
    run = scores.ScoreRun(spark, small_root)
    published = run.published()
    assert published.columns == scores.PUBLIC_COLUMNS
    index = run.index
    assert published.count() == index.count()
    levels = {r.prep_level for r in index.select("prep_level").distinct().collect()}
    assert levels <= {"Very Low", "Low", "Medium", "High", "Very High", None}
    national = run.national_average().collect()
    assert len(national) == 1 and national[0].country == "United States"
    mean = index.agg({"prep_score_1": "avg"}).collect()[0][0]
    assert national[0].prep_score == pytest.approx(mean)
    states = run.state_averages()
    assert states.count() == published.select("st_stusps").distinct().count()


def test_scores_stay_in_range(spark, small_root):
    run = scores.ScoreRun(spark, small_root)
    for c in ["bed_score_1", "staff_score_1", "staff_score_2", "dem_score_1", "se_score_1",
              "proj_score_1", "bed_score_2", "dem_score_2", "proj_score_2"]:
        lo, hi = run.pillars.agg({c: "min"}).collect()[0][0], run.pillars.agg({c: "max"}).collect()[0][0]
        assert lo is None or (lo >= 0 and hi <= 100)
    states = scan_table(spark, small_root, "state_areas")
    assert states.count() > 0


def test_density_needs_only_counties_and_profiles(spark, scratch):
    spark.createDataFrame([("1", 2.0), ("2", 0.0), ("3", 1.0), ("4", 4.0)],
                          "geoid string, land_sqmi double").write.parquet(f"{scratch}/county_areas.parquet")
    spark.createDataFrame([("1", 10), ("2", 10), ("3", 25)],
                          "geoid string, total_population_2018 long").write.parquet(f"{scratch}/county_profiles.parquet")
    got = sorted(map(tuple, scores.density_percentiles(spark, scratch).collect()))
    assert got == [("1", 5.0, 1, 0), ("2", None, None, None), ("3", 25.0, 2, 100), ("4", None, None, None)]
