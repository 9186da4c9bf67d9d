"""Spatial joins as grid-cell equi-joins with exact tests.

Spark has no spatial join, and a plain join on a geometric predicate would be
a cartesian product. Instead every polygon is listed under the grid cells its
bounding box covers and every point under the one cell holding it, and the
two sides are equi-joined on the cell: an ordinary shuffle (or broadcast)
join that Spark partitions by cell. Only the candidate pairs of one cell
reach the exact test of :mod:`countylens.functions.geometry`.

The cell lists carry ids and bounding boxes only; geometry is attached to the
(few) candidate pairs afterwards, so the shuffles stay narrow. A pair of
polygons found in several shared cells is tested once: only in the cell
holding the lower-left corner of the overlap of their boxes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.functions.geometry import (bbox_columns, edges_contain_sql, polygon_edges_sql,
                                          polygons_nest_sql, segments_meet_sql)

# Default grid cell side in degrees: about the size of a county or a 40
# minute drive area, so most polygons cover a handful of cells.
DEFAULT_CELL = 0.25


def _cell(v, size: float) -> F.Column:
    return F.floor(v / F.lit(size)).cast("long")


def explode_polygons(areas: DataFrame, key: str, geom: str = "geom") -> DataFrame:
    """One row per polygon: ``key``, ``part``, ``poly`` and its bounding box."""
    parts = areas.select(key, F.posexplode(geom).alias("part", "poly"))
    return parts.withColumns(bbox_columns("poly")).where(F.size(F.col("poly")) > 0)


def polygon_cells(polys: DataFrame, key: str, size: float) -> DataFrame:
    """(key, part, cx, cy, bbox) for every grid cell a polygon's box covers."""
    return (polys
            .withColumn("cx", F.explode(F.sequence(_cell(F.col("minx"), size),
                                                   _cell(F.col("maxx"), size))))
            .withColumn("cy", F.explode(F.sequence(_cell(F.col("miny"), size),
                                                   _cell(F.col("maxy"), size))))
            .select(key, "part", "cx", "cy", "minx", "miny", "maxx", "maxy"))


def band_edges(polys: DataFrame, key: str, band: float) -> DataFrame:
    """Each polygon's ring edges grouped by horizontal band of height ``band``.

    One row per (key, part, band) with the edges whose y-range meets the
    band. The lists are bounded by one polygon's edges in one band.
    """
    rings = polys.select(key, "part", F.posexplode("poly").alias("ring", "r"))
    edges = (rings.select(key, "part", "ring",
                          F.explode(F.expr(polygon_edges_sql("array(r)"))).alias("e"))
             .select(key, "part", F.struct(F.col("ring"), "e.ax", "e.ay", "e.bx", "e.by")
                     .alias("edge")))
    lo = _cell(F.least("edge.ay", "edge.by"), band)
    hi = _cell(F.greatest("edge.ay", "edge.by"), band)
    return (edges.withColumn("band", F.explode(F.sequence(lo, hi)))
            .groupBy(key, "part", "band").agg(F.collect_list("edge").alias("edges")))


def join_points_in_areas(points: DataFrame, point_key: str, x: str, y: str,
                         areas: DataFrame, area_key: str, geom: str = "geom",
                         cell: float = DEFAULT_CELL, band: float | None = None) -> DataFrame:
    """Distinct ``(point_key, area_key)`` pairs where the area contains the point.

    Containment includes the boundary and excludes the strict inside of holes,
    so a point on a shared border pairs with each bordering area. Points with
    a null coordinate pair with nothing. Candidates come from the cell join;
    each is then tested against only the polygon's edges in the point's
    horizontal band (height ``band``), not the whole outline.
    """
    band = band or cell / 8
    pts = (points.select(point_key, F.col(x).cast("double").alias("px"),
                         F.col(y).cast("double").alias("py"))
           .where(F.col("px").isNotNull() & F.col("py").isNotNull())
           .withColumn("cx", _cell(F.col("px"), cell))
           .withColumn("cy", _cell(F.col("py"), cell)))
    polys = explode_polygons(areas, area_key, geom)
    cells = polygon_cells(polys, area_key, cell)
    candidates = (pts.join(cells, ["cx", "cy"], "inner")
                  .where((F.col("px") >= F.col("minx")) & (F.col("px") <= F.col("maxx"))
                         & (F.col("py") >= F.col("miny")) & (F.col("py") <= F.col("maxy")))
                  .select(point_key, "px", "py", area_key, "part",
                          _cell(F.col("py"), band).alias("band")))
    tested = (candidates.join(band_edges(polys, area_key, band), [area_key, "part", "band"],
                              "inner")
              .where(F.expr(edges_contain_sql("edges", "px", "py"))))
    return tested.select(point_key, area_key).distinct()


def assign_points(points: DataFrame, point_key: str, x: str, y: str, areas: DataFrame,
                  area_key: str, geom: str = "geom", cell: float = DEFAULT_CELL) -> DataFrame:
    """Left spatial join: every point with each area containing it, or a null key."""
    pairs = join_points_in_areas(points, point_key, x, y, areas, area_key, geom, cell)
    return points.select(point_key).join(pairs, point_key, "left")


def explode_edges(polys: DataFrame, key: str, size: float) -> DataFrame:
    """Every ring edge of every polygon, listed under each grid cell its box covers."""
    edges = (polys.select(key, "part", F.explode(F.expr(polygon_edges_sql("poly"))).alias("e"))
             .select(key, "part", "e.ax", "e.ay", "e.bx", "e.by")
             .withColumns({"eminx": F.least("ax", "bx"), "emaxx": F.greatest("ax", "bx"),
                           "eminy": F.least("ay", "by"), "emaxy": F.greatest("ay", "by")}))
    return (edges
            .withColumn("cx", F.explode(F.sequence(_cell(F.col("eminx"), size),
                                                   _cell(F.col("emaxx"), size))))
            .withColumn("cy", F.explode(F.sequence(_cell(F.col("eminy"), size),
                                                   _cell(F.col("emaxy"), size)))))


def _side(df: DataFrame, key: str, tag: str) -> DataFrame:
    cols = ["part", "ax", "ay", "bx", "by", "eminx", "emaxx", "eminy", "emaxy"]
    return df.select(key, "cx", "cy", *[F.col(c).alias(tag + c) for c in cols])


def join_meeting_areas(left: DataFrame, left_key: str, right: DataFrame, right_key: str,
                       geom: str = "geom", cell: float = DEFAULT_CELL,
                       right_geom: str | None = None, edge_cell: float | None = None) -> DataFrame:
    """Distinct ``(left_key, right_key)`` pairs of areas sharing at least one point.

    Crossing edges, touching corners and containment all count; the strict
    inside of a hole is not part of its area. Two steps, both equi-joins on
    grid cells:

    * edges: every edge is listed under the cells of side ``edge_cell`` its
      box covers; edges of the two sides sharing a cell are tested exactly
      (each edge pair once, in the cell holding the corner of their box
      overlap). Polygon pairs with a meeting edge pair meet.
    * nesting: the remaining polygon pairs whose boxes overlap (found on the
      coarser ``cell`` grid) meet only if one lies inside the other, which
      one vertex of each decides.

    So the work grows with the edges near each other, not with the product
    of the vertex counts of every pair.
    """
    right_geom = right_geom or geom
    edge_cell = edge_cell or cell / 4
    lp = explode_polygons(left, left_key, geom)
    rp = explode_polygons(right, right_key, right_geom)

    le = _side(explode_edges(lp, left_key, edge_cell), left_key, "l")
    re_ = _side(explode_edges(rp, right_key, edge_cell), right_key, "r")
    ox, oy = F.greatest("leminx", "reminx"), F.greatest("leminy", "reminy")
    seg = segments_meet_sql(("lax", "lay", "lbx", "lby"), ("rax", "ray", "rbx", "rby"))
    touching = (le.join(re_, ["cx", "cy"], "inner")
                .where((ox <= F.least("lemaxx", "remaxx")) & (oy <= F.least("lemaxy", "remaxy"))
                       & (F.col("cx") == _cell(ox, edge_cell))
                       & (F.col("cy") == _cell(oy, edge_cell)))
                .where(F.expr(seg))
                .select(left_key, F.col("lpart").alias("lpart"), right_key,
                        F.col("rpart").alias("rpart"))
                .distinct())

    lc = polygon_cells(lp, left_key, cell).withColumnsRenamed(
        {"part": "lpart", "minx": "lminx", "miny": "lminy", "maxx": "lmaxx", "maxy": "lmaxy"})
    rc = polygon_cells(rp, right_key, cell).withColumnsRenamed(
        {"part": "rpart", "minx": "rminx", "miny": "rminy", "maxx": "rmaxx", "maxy": "rmaxy"})
    bx, by = F.greatest("lminx", "rminx"), F.greatest("lminy", "rminy")
    candidates = (lc.join(rc, ["cx", "cy"], "inner")
                  .where((bx <= F.least("lmaxx", "rmaxx")) & (by <= F.least("lmaxy", "rmaxy"))
                         & (F.col("cx") == _cell(bx, cell)) & (F.col("cy") == _cell(by, cell)))
                  .select(left_key, "lpart", right_key, "rpart"))
    keys = [left_key, "lpart", right_key, "rpart"]
    lshape = lp.select(left_key, F.col("part").alias("lpart"), F.col("poly").alias("lpoly"))
    rshape = rp.select(right_key, F.col("part").alias("rpart"), F.col("poly").alias("rpoly"))
    nested = (candidates.join(touching, keys, "left_anti")
              .join(lshape, [left_key, "lpart"], "inner")
              .join(rshape, [right_key, "rpart"], "inner")
              .where(F.expr(polygons_nest_sql("lpoly", "rpoly")))
              .select(*keys))
    return touching.unionByName(nested).select(left_key, right_key).distinct()
