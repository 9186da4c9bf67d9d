"""Forecast files read from inside release archives."""

from __future__ import annotations

import datetime as dt
import zipfile

from countylens.plans.forecast import MEASURES, load_newest_archive
from countylens.sources import archives

HEADER = "v1,location_id,location_name,date," + ",".join(MEASURES) + "\n"


def write(path, members):
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)


def test_newest_release_is_loaded_from_archives(spark, scratch):
    # Made-up forecasts: names with blanks, quotes and line ends, a broken date, missing values.
    newest = HEADER + ('1,7,"Alpha, ""A""",2020-04-01,3.5,0.1234567890123456,,1e-300,0,2\n'
                       '2,7, Beta ,4/2/2020,,,,,,\n3,8,"Two\nlines",2020-04-02,1,2,3,4,5,6\n')
    write(f"{scratch}/one.zip", {"2020_04_07.06.all/Hospitalization_all_locs.csv": HEADER + "1,1,Old,2020-04-01,9,9,9,9,9,9\n",
                                 "notes/Hospitalization_all_locs.csv": "x\n1\n"})
    write(f"{scratch}/two words.zip", {"2020_04_12.02.all/Hospitalization_all_locs.csv": newest,
                                       "2020_04_12.02.all/Summary_stats_all_locs.csv": "v1,other\n5,6\n",
                                       "2020_04_30.02.all/Summary_stats_all_locs.csv": "v1\n5\n"})
    # The same date in another archive, with reordered columns and one that is not declared.
    write(f"{scratch}/three.zip", {"2020_04_12.03.all/Hospitalization_all_locs.csv":
                                   "date,extra,v1,location_name\n2020-04-03,x,1,Gamma\n"})
    with open(f"{scratch}/readme.txt", "w") as file:
        file.write("no archive")
    rows = sorted(map(tuple, load_newest_archive(spark, scratch).collect()))
    first, second, day = "2020_04_12.02.all", "2020_04_12.03.all", dt.date(2020, 4, 12)
    name = "/Hospitalization_all_locs.csv"
    assert rows == [
        (first + name, day, 1, 7, 'Alpha, "A"', dt.date(2020, 4, 1), 3.5, 0.1234567890123456, None, 1e-300, 0.0, 2.0),
        (first + name, day, 2, 7, " Beta ", None, None, None, None, None, None, None),
        (first + name, day, 3, 8, "Two\nlines", dt.date(2020, 4, 2), 1.0, 2.0, 3.0, 4.0, 5.0, 6.0),
        (second + name, day, 1, None, "Gamma", dt.date(2020, 4, 3), *[None] * 6)]


def test_large_member_is_read_in_pieces(spark, scratch):
    lines = "".join(f"{k},1,Alpha,2020-04-01,{k}.5,1,1,1,1,1\n" for k in range(200_000))
    write(f"{scratch}/large.zip", {"2020_04_12/Hospitalization_all_locs.csv": HEADER + lines})
    assert len(lines) > archives.PIECE_BYTES
    found = load_newest_archive(spark, scratch).selectExpr("count(*)", "sum(ICUbed_mean)", "count(distinct v1)").first()
    assert tuple(found) == (200_000, sum(k + 0.5 for k in range(200_000)), 200_000)


def test_each_member_has_its_own_task(spark, scratch):
    write(f"{scratch}/many.zip", {f"2020_04_12.{k}/Hospitalization_all_locs.csv": HEADER for k in range(6)})
    assert load_newest_archive(spark, scratch).rdd.getNumPartitions() == 6
