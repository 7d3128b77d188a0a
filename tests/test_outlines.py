"""Ring tracing: unit cases and properties of the traced rings on the stored rasters."""

from __future__ import annotations

import numpy as np

from tessera.operators import raster as rs
from tessera.plans import raster


def _boundary(mask):
    h, w = mask.shape
    p = np.pad(mask, 1, constant_values=False)
    inner = np.ones_like(mask)
    for dy in (-1, 0, 1):
        for dx in (-1, 0, 1):
            inner &= p[1 + dy: 1 + dy + h, 1 + dx: 1 + dx + w]
    ys, xs = np.nonzero(mask & ~inner)
    return {(int(x), int(y)) for x, y in zip(xs, ys)}


def test_rectangle_with_hole():
    mask = np.zeros((12, 14), dtype=bool)
    mask[2:10, 3:12] = True
    mask[5:7, 6:8] = False
    b = _boundary(mask)
    outer = rs.moore_trace(b, (3, 2), (2, 2))
    assert len(outer) == 2 * (9 + 8) - 4
    assert set(outer) == {p for p in b if p[0] in (3, 11) or p[1] in (2, 9)}
    hole = rs.moore_trace(b, (6, 4), (6, 5))
    # An 8-connected path around a 2 × 2 hole cuts its four corners.
    around = {(x, y) for x in range(5, 9) for y in range(4, 8)} - {(x, y) for x in (6, 7) for y in (5, 6)}
    assert set(hole) == around - {(5, 4), (8, 4), (5, 7), (8, 7)}


def test_single_pixel_region():
    assert rs.moore_trace({(4, 4)}, (4, 4), (3, 4)) == [(4, 4)]


def test_traced_rings_are_closed_paths(spark, small):
    got = raster.trace_region_outlines(spark, small).collect()
    assert got
    for r in got:
        pts = [(p.x, p.y) for p in r.points]
        for a, b in zip(pts, pts[1:] + pts[:1]):
            assert max(abs(a[0] - b[0]), abs(a[1] - b[1])) <= 1
        assert r.n_points == len(pts)
    outlines = [r for r in got if r.ring_id == 0]
    assert all(not r.is_hole for r in outlines)
