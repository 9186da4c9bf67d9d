"""Map layers whose shapes are stored as well-known binary, as map databases keep them.

Shapes are decoded for whole Arrow columns at once. All shapes of a column are
read side by side: each step reads the next ring of every shape that still has
one, so the number of steps is that of the most detailed shape's rings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylens.functions.geometry import reproject_area, reproject_point

POINT, POLYGON, MULTIPOLYGON = 1, 3, 6
# Bit of the type number that says that a coordinate system follows.
HAS_SRID = 0x20000000

POINT_TYPE = "struct<x:double,y:double>"
AREA_TYPE = f"array<array<array<{POINT_TYPE}>>>"


class ShapeError(ValueError):
    """A stored shape is broken or not of the expected kind."""


class Shapes:
    """The bytes of a column of shapes, with a reading position for each shape."""

    def __init__(self, column: pa.Array) -> None:
        column = column.cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        self.data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        self.at, self.ends = offsets[:-1].copy(), offsets[1:]
        self.little = np.zeros(len(column), bool)

    def take(self, rows: np.ndarray, size: int) -> np.ndarray:
        """The next ``size`` bytes of each of the shapes ``rows``."""
        if (self.at[rows] + size > self.ends[rows]).any():
            raise ShapeError("a shape ends too early")
        found = self.data[self.at[rows][:, None] + np.arange(size)]
        self.at[rows] += size
        return found

    def number(self, rows: np.ndarray) -> np.ndarray:
        """The next 32-bit number of each shape, in the shape's own byte order."""
        found = self.take(rows, 4)
        found = np.where(self.little[rows][:, None], found[:, ::-1], found)
        return found.copy().view(">u4")[:, 0].astype(np.int64)

    def header(self, rows: np.ndarray) -> np.ndarray:
        """Read byte order and type; every shape, also inside another one, begins with them."""
        order = self.take(rows, 1)[:, 0]
        if (order > 1).any():
            raise ShapeError("a shape has no byte order")
        self.little[rows] = order == 1
        kind = self.number(rows)
        with_srid = rows[kind & HAS_SRID > 0]
        self.take(with_srid, 4)
        return kind & ~HAS_SRID


def read_points(shapes: Shapes, first: np.ndarray, sizes: np.ndarray, little: np.ndarray) -> pa.StructArray:
    """The points of runs of coordinates: where each begins, its number of points and its byte order."""
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    begin = np.repeat(first, sizes) + 16 * place
    found = shapes.data[begin[:, None] + np.arange(16)].reshape(-1, 2, 8)
    found = np.where(np.repeat(little, sizes)[:, None, None], found, found[:, :, ::-1])
    xy = np.ascontiguousarray(found).view("<f8")[:, :, 0]
    return pa.StructArray.from_arrays([pa.array(xy[:, 0].copy()), pa.array(xy[:, 1].copy())], ["x", "y"])


def nest(values: pa.Array, owner: np.ndarray, n: int) -> pa.ListArray:
    """Lists of consecutive values, each belonging to one of ``n`` owners in ascending order."""
    offsets = np.r_[0, np.cumsum(np.bincount(owner, minlength=n))]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def decode_points(column: pa.Array) -> pa.Array:
    """Points from well-known binary; null stays null."""
    known = np.flatnonzero(column.is_valid())
    shapes = Shapes(column.drop_null())
    rows = np.arange(len(known))
    if (shapes.header(rows) != POINT).any():
        raise ShapeError("a shape is not a point")
    first = shapes.at.copy()
    shapes.take(rows, 16)
    points = read_points(shapes, first, np.ones(len(rows), np.int64), shapes.little)
    return spread(points, known, len(column))


def decode_areas(column: pa.Array) -> pa.Array:
    """Polygons and multipolygons from well-known binary, as lists of polygons; null stays null.

    Polygons, their rings and the rings' points keep their order. Both byte
    orders occur, also within one shape. Broken shapes and other kinds raise a
    :class:`ShapeError`.
    """
    known = np.flatnonzero(column.is_valid())
    shapes = Shapes(column.drop_null())
    rows = np.arange(len(known))
    kind = shapes.header(rows)
    if not np.isin(kind, (POLYGON, MULTIPOLYGON)).all():
        raise ShapeError("a shape is not an area")
    single = kind == POLYGON
    polygons = np.ones(len(rows), np.int64)
    polygons[~single] = shapes.number(rows[~single])
    done, rings = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    # For each polygon its shape; for each ring its shape, polygon, first byte, size and byte order.
    found_polygons, found_rings = [np.zeros((2, 0), np.int64)], [np.zeros((5, 0), np.int64)]
    while (rest := np.flatnonzero((rings > 0) | (done < polygons))).size:
        new = rest[rings[rest] == 0]
        inner = new[~single[new]]
        if (shapes.header(inner) != POLYGON).any():
            raise ShapeError("a part of an area is not a polygon")
        rings[new] = shapes.number(new)
        found_polygons.append(np.stack([new, done[new]]))
        done[new] += 1
        with_ring = rest[rings[rest] > 0]
        sizes = shapes.number(with_ring)
        if (shapes.at[with_ring] + 16 * sizes > shapes.ends[with_ring]).any():
            raise ShapeError("a shape ends too early")
        found_rings.append(np.stack([with_ring, done[with_ring] - 1, shapes.at[with_ring], sizes,
                                     shapes.little[with_ring]]))
        shapes.at[with_ring] += 16 * sizes
        rings[with_ring] -= 1
    polygon = np.concatenate(found_polygons, 1)
    polygon = polygon[:, np.lexsort(polygon[::-1])]
    ring = np.concatenate(found_rings, 1)
    # Rings of a polygon were met in their order, which their first bytes keep.
    ring = ring[:, np.lexsort(ring[[2, 0]])]
    before = np.cumsum(polygons) - polygons
    points = read_points(shapes, ring[2], ring[3], ring[4] > 0)
    rings_of = nest(points, np.repeat(np.arange(ring.shape[1]), ring[3]), ring.shape[1])
    polygons_of = nest(rings_of, before[ring[0]] + ring[1], polygon.shape[1])
    return spread(nest(polygons_of, polygon[0], len(rows)), known, len(column))


def spread(values: pa.Array, places: np.ndarray, n: int) -> pa.Array:
    """``values`` at ``places`` of a column with ``n`` rows, null elsewhere."""
    at = np.full(n, -1)
    at[places] = np.arange(len(places))
    return values.take(pa.array(at, pa.int64(), mask=at < 0))


def decode_shapes(shape: Column, areas: bool = True) -> Column:
    """A column of well-known binary as areas, or as points."""
    read = decode_areas if areas else decode_points

    @F.arrow_udf(AREA_TYPE if areas else POINT_TYPE)
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield read(column)

    return decode(shape)


def load_layer(stored: DataFrame, srid: int, geom: str = "geom", areas: bool = True) -> DataFrame:
    """A stored layer with its shapes decoded and in degrees; all other columns are unchanged.

    ``srid`` is the coordinate system of the stored shapes: 4269 or 4326 (degrees,
    taken as equal) or 3857 (metres). Filter rows before, so that only the shapes
    that are needed get decoded.
    """
    to_degrees = reproject_area if areas else reproject_point
    decoded = stored.withColumn(geom, decode_shapes(F.col(geom), areas))
    return decoded.withColumn(geom, to_degrees(geom, srid))
