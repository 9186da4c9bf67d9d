"""Shapes decoded from well-known binary, compared with the shapes they were encoded from."""

from __future__ import annotations

import math
import random
import struct

import pyarrow as pa
import pytest

from countylens.sources.layers import ShapeError, decode_areas, decode_points, load_layer


def encode(area, order, kind=6, srid=None):
    """One area as well-known binary; ``order`` gives the byte order of each next header."""
    def head(number, extra=None):
        mark = next(order)
        flag = 0x20000000 if extra else 0
        out = struct.pack("<B", mark == "<") + struct.pack(mark + "I", number | flag)
        return mark, out + (struct.pack(mark + "I", extra) if extra else b"")

    def polygon(rings, extra=None):
        mark, out = head(3, extra)
        out += struct.pack(mark + "I", len(rings))
        for ring in rings:
            out += struct.pack(mark + "I", len(ring))
            out += b"".join(struct.pack(mark + "2d", *p) for p in ring)
        return out

    if kind == 3:
        return polygon(area[0], srid)
    mark, out = head(6, srid)
    return out + struct.pack(mark + "I", len(area)) + b"".join(map(polygon, area))


def orders(rng):
    while True:
        yield rng.choice("<>")


def made_up_area(rng):
    def ring():
        points = [(rng.uniform(-170, 170), rng.uniform(-80, 80)) for _ in range(rng.randint(0, 6))]
        return points + points[:1]
    return [[ring() for _ in range(rng.randint(0, 4))] for _ in range(rng.randint(0, 4))]


def plain(value):
    return value and [[[(p["x"], p["y"]) for p in ring] for ring in polygon] for polygon in value]


def test_areas_come_back_in_order():
    rng = random.Random(11)
    areas = [made_up_area(rng) for _ in range(300)]
    stored = [encode(a, orders(rng), srid=rng.choice([None, 4269])) for a in areas]
    stored[7] = areas[7] = None
    areas[9] = [[[(0.0, 0.0), (3.0, 0.0), (0.0, 3.0), (0.0, 0.0)], [(1.0, 1.0), (1.5, 1.0), (1.0, 1.5), (1.0, 1.0)]]]
    stored[9] = encode(areas[9], iter(">"), kind=3)
    column = pa.array(stored, pa.binary())
    assert [plain(v) for v in decode_areas(column).to_pylist()] == areas
    assert [plain(v) for v in decode_areas(column[5:12]).to_pylist()] == areas[5:12]
    assert decode_areas(column[:0]).to_pylist() == []


def test_points_and_broken_shapes():
    points = [struct.pack("<BI2d", 1, 1, 4.5, -3.0), None, struct.pack(">BI2d", 0, 1, 7.0, 8.0)]
    assert decode_points(pa.array(points, pa.binary())).to_pylist() == [
        {"x": 4.5, "y": -3.0}, None, {"x": 7.0, "y": 8.0}]
    whole = encode([[[(0.0, 0.0), (1.0, 0.0), (0.0, 0.0)]]], iter("<<"))
    for broken in (points[0], whole[:-3], whole[:7], b"\x07" + whole[1:], b""):
        with pytest.raises(ShapeError):
            decode_areas(pa.array([whole, broken], pa.binary()))


def test_layer_in_metres_is_brought_to_degrees(spark):
    rng = random.Random(4)
    areas = [made_up_area(rng) for _ in range(40)]
    metres = [[[[(6378137 * math.radians(x), 6378137 * math.log(math.tan(math.pi / 4 + math.radians(y) / 2)))
                 for x, y in ring] for ring in polygon] for polygon in area] for area in areas]
    rows = [(k, None if k == 3 else encode(m, orders(rng)), f"name {k}") for k, m in enumerate(metres)]
    stored = spark.createDataFrame(rows, "id long, geom binary, name string")
    found = load_layer(stored, 3857).orderBy("id").collect()
    assert [r.name for r in found] == [r[2] for r in rows]
    assert found[3].geom is None
    for row, area in zip(found, areas):
        if row.id != 3:
            assert [[len(ring) for ring in polygon] for polygon in row.geom] == [[len(r) for r in p] for p in area]
            flat = [v for polygon in row.geom for ring in polygon for p in ring for v in (p.x, p.y)]
            assert flat == pytest.approx([v for polygon in area for ring in polygon for p in ring for v in p], abs=1e-9)
    with pytest.raises(ValueError, match="unsupported"):
        load_layer(stored, 2163)
