"""Exact planar geometry tests as Spark SQL expressions.

Areas are ``array<array<array<struct<x,y>>>>``: polygons, each a list of
closed rings (shell first, then holes). The tests are built from Spark's
higher-order array functions (``exists``, ``filter``, ``aggregate``), so they
run inside the JVM on whole batches of rows; no Python is involved.

Boundaries count: a point on an edge is inside, and two areas that only touch
meet. Coordinates are planar and edges straight. With coordinates that are
binary fractions (such as multiples of 1/4096) the orientation products are
exact in double precision, so border cases are decided exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coordinate systems in degrees of longitude and latitude (treated as equal).
DEGREE_SRIDS = (4269, 4326)
# Spherical (web) Mercator, in metres, and the sphere radius it uses.
MERCATOR_SRID = 3857
MERCATOR_RADIUS = 6378137.0


def _edge(ring: str, i: str) -> tuple[str, str, str, str]:
    """x/y of the start and end vertex of edge ``i`` (1-based end index) of ``ring``."""
    return (f"{ring}[{i} - 1].x", f"{ring}[{i} - 1].y", f"{ring}[{i}].x", f"{ring}[{i}].y")


def _edges(ring: str) -> str:
    """Indexes of the edges of a closed ring (empty for a degenerate ring)."""
    return f"IF(size({ring}) >= 2, sequence(1, size({ring}) - 1), array())"


def ring_boundary_sql(ring: str, px: str, py: str, var: str = "_i") -> str:
    """The point lies on an edge of the ring."""
    ax, ay, bx, by = _edge(ring, var)
    return (f"exists({_edges(ring)}, {var} -> "
            f"(({bx}) - ({ax})) * (({py}) - ({ay})) - (({by}) - ({ay})) * (({px}) - ({ax})) = 0 "
            f"AND ({px}) BETWEEN least({ax}, {bx}) AND greatest({ax}, {bx}) "
            f"AND ({py}) BETWEEN least({ay}, {by}) AND greatest({ay}, {by}))")


def ring_odd_sql(ring: str, px: str, py: str, var: str = "_j") -> str:
    """A ray from the point towards +x crosses the ring an odd number of times."""
    ax, ay, bx, by = _edge(ring, var)
    crossing = (f"(({ay}) > ({py})) <> (({by}) > ({py})) AND "
                f"({px}) < ({bx} - {ax}) * (({py}) - {ay}) / ({by} - {ay}) + {ax}")
    return f"size(filter({_edges(ring)}, {var} -> {crossing})) % 2 = 1"


def polygon_contains_sql(poly: str, px: str, py: str) -> str:
    """Inside or on the shell, and not strictly inside any hole."""
    shell = f"{poly}[0]"
    in_shell = (f"({ring_boundary_sql(shell, px, py, '_i1')} OR "
                f"{ring_odd_sql(shell, px, py, '_j1')})")
    in_hole = (f"exists(slice({poly}, 2, greatest(size({poly}) - 1, 0)), _h -> "
               f"{ring_odd_sql('_h', px, py, '_j2')} AND NOT "
               f"{ring_boundary_sql('_h', px, py, '_i2')})")
    return f"(size({poly}) > 0 AND {in_shell} AND NOT {in_hole})"


def area_contains_sql(area: str, px: str, py: str) -> str:
    """Some polygon of the area contains the point (boundary included)."""
    return f"exists({area}, _p -> {polygon_contains_sql('_p', px, py)})"


def _on_edge(e: str, px: str, py: str) -> str:
    return (f"(({e}.bx - {e}.ax) * (({py}) - {e}.ay) - ({e}.by - {e}.ay) * (({px}) - {e}.ax) = 0 "
            f"AND ({px}) BETWEEN least({e}.ax, {e}.bx) AND greatest({e}.ax, {e}.bx) "
            f"AND ({py}) BETWEEN least({e}.ay, {e}.by) AND greatest({e}.ay, {e}.by))")


def _crosses(e: str, px: str, py: str) -> str:
    return (f"(({e}.ay > ({py})) <> ({e}.by > ({py})) AND "
            f"({px}) < ({e}.bx - {e}.ax) * (({py}) - {e}.ay) / ({e}.by - {e}.ay) + {e}.ax)")


def edges_contain_sql(edges: str, px: str, py: str) -> str:
    """Containment decided from the edges (``ring``, ``ax``..``by``) that span the point's y.

    The same rule as :func:`polygon_contains_sql` (ring 0 is the shell, other
    rings are holes), but it only needs the edges whose y-range holds the
    point: the ray crossings and any edge through the point are among them.
    """
    shell_on = f"exists({edges}, _e -> _e.ring = 0 AND {_on_edge('_e', px, py)})"
    shell_odd = (f"size(filter({edges}, _e -> _e.ring = 0 AND {_crosses('_e', px, py)})) "
                 f"% 2 = 1")
    holes = f"array_distinct(transform(filter({edges}, _e -> _e.ring > 0), _e -> _e.ring))"
    in_hole = (f"exists({holes}, _h -> "
               f"size(filter({edges}, _e -> _e.ring = _h AND {_crosses('_e', px, py)})) % 2 = 1 "
               f"AND NOT exists({edges}, _e -> _e.ring = _h AND {_on_edge('_e', px, py)}))")
    return f"(({shell_on} OR {shell_odd}) AND NOT {in_hole})"


def _orient(ax, ay, bx, by, cx, cy) -> str:
    return f"signum((({bx}) - ({ax})) * (({cy}) - ({ay})) - (({by}) - ({ay})) * (({cx}) - ({ax})))"


def _within(ax, ay, bx, by, cx, cy) -> str:
    return (f"(({cx}) BETWEEN least({ax}, {bx}) AND greatest({ax}, {bx}) AND "
            f"({cy}) BETWEEN least({ay}, {by}) AND greatest({ay}, {by}))")


def segments_meet_sql(p: tuple[str, str, str, str], q: tuple[str, str, str, str]) -> str:
    """Closed segments p and q share at least one point."""
    p1x, p1y, p2x, p2y = p
    q1x, q1y, q2x, q2y = q
    d1 = _orient(q1x, q1y, q2x, q2y, p1x, p1y)
    d2 = _orient(q1x, q1y, q2x, q2y, p2x, p2y)
    d3 = _orient(p1x, p1y, p2x, p2y, q1x, q1y)
    d4 = _orient(p1x, p1y, p2x, p2y, q2x, q2y)
    return (f"(({d1}) * ({d2}) < 0 AND ({d3}) * ({d4}) < 0) "
            f"OR (({d1}) = 0 AND {_within(q1x, q1y, q2x, q2y, p1x, p1y)}) "
            f"OR (({d2}) = 0 AND {_within(q1x, q1y, q2x, q2y, p2x, p2y)}) "
            f"OR (({d3}) = 0 AND {_within(p1x, p1y, p2x, p2y, q1x, q1y)}) "
            f"OR (({d4}) = 0 AND {_within(p1x, p1y, p2x, p2y, q2x, q2y)})")


def polygon_edges_sql(poly: str) -> str:
    """All edges of all rings of a polygon as ``struct(ax, ay, bx, by)``."""
    return (f"flatten(transform({poly}, _r -> transform({_edges('_r')}, _k -> "
            f"named_struct('ax', _r[_k - 1].x, 'ay', _r[_k - 1].y, "
            f"'bx', _r[_k].x, 'by', _r[_k].y))))")


def polygons_meet_sql(a: str, b: str) -> str:
    """Two polygons (with holes) share at least one point.

    Either some edge of one meets some edge of the other, or, when no edges
    meet, one polygon lies wholly in the other: then any vertex of its shell
    decides, so only the first is tested.
    """
    ea, eb = polygon_edges_sql(a), polygon_edges_sql(b)
    edges_meet = (f"exists({ea}, _e -> exists({eb}, _f -> "
                  + segments_meet_sql(("_e.ax", "_e.ay", "_e.bx", "_e.by"),
                                      ("_f.ax", "_f.ay", "_f.bx", "_f.by")) + "))")
    a_in_b = polygon_contains_sql(b, f"{a}[0][0].x", f"{a}[0][0].y")
    b_in_a = polygon_contains_sql(a, f"{b}[0][0].x", f"{b}[0][0].y")
    return f"({edges_meet} OR {a_in_b} OR {b_in_a})"


def polygons_nest_sql(a: str, b: str) -> str:
    """The first shell vertex of either polygon lies in the other (boundary included).

    For two polygons whose edges do not meet, this decides whether one lies
    inside the other.
    """
    a_in_b = polygon_contains_sql(b, f"{a}[0][0].x", f"{a}[0][0].y")
    b_in_a = polygon_contains_sql(a, f"{b}[0][0].x", f"{b}[0][0].y")
    return f"({a_in_b} OR {b_in_a})"


def bbox_columns(poly: str) -> dict[str, Column]:
    """Bounding box of a polygon (its shell) as four columns."""
    shell = f"{poly}[0]"
    return {
        "minx": F.expr(f"array_min(transform({shell}, _v -> _v.x))"),
        "miny": F.expr(f"array_min(transform({shell}, _v -> _v.y))"),
        "maxx": F.expr(f"array_max(transform({shell}, _v -> _v.x))"),
        "maxy": F.expr(f"array_max(transform({shell}, _v -> _v.y))"),
    }


def point(x: str, y: str) -> Column:
    return F.struct(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))


def _mercator_to_degrees(p) -> Column:
    r = F.lit(MERCATOR_RADIUS)
    lon = p["x"] / r * F.lit(180.0 / math.pi)
    lat = (F.lit(2.0) * F.atan(F.exp(p["y"] / r)) - F.lit(math.pi / 2)) * F.lit(180.0 / math.pi)
    return F.struct(lon.alias("x"), lat.alias("y"))


def reproject_point(c, from_srid: int) -> Column:
    """A point column in degrees; degree systems pass unchanged, Mercator is converted."""
    c = F.col(c) if isinstance(c, str) else c
    if from_srid in DEGREE_SRIDS:
        return c
    if from_srid == MERCATOR_SRID:
        return F.when(c.isNotNull(), _mercator_to_degrees(c))
    raise ValueError(f"unsupported coordinate system {from_srid}")


def reproject_area(c, from_srid: int) -> Column:
    """An area column in degrees; every vertex of every ring is converted."""
    c = F.col(c) if isinstance(c, str) else c
    if from_srid in DEGREE_SRIDS:
        return c
    if from_srid == MERCATOR_SRID:
        return F.transform(c, lambda poly: F.transform(
            poly, lambda ring: F.transform(ring, _mercator_to_degrees)))
    raise ValueError(f"unsupported coordinate system {from_srid}")
