"""End-to-end jobs: laws of the rendered tables, filters and restarts."""

from __future__ import annotations

import numpy as np

from tessera.operators import segmentation


def _square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side)]


def test_regions_and_holes_pass_their_limits(spark):
    """At a downsample of 64, a reference patch has 64 raster pixels."""
    rings = [
        ("s", 0, 0, False, _square(0, 0, 40)), ("s", 0, 1, True, _square(2, 2, 10)), ("s", 0, 2, True, _square(20, 2, 12)),
        ("s", 0, 3, True, _square(2, 20, 10)), ("s", 1, 0, False, _square(50, 50, 8)), ("s", 2, 0, False, _square(60, 0, 9)),
        ("s", 3, 0, False, _square(80, 0, 20)), ("s", 3, 1, True, _square(80, 0, 20)),
    ]
    rings = spark.createDataFrame(rings, "slide_id string, region_id int, ring_id int, is_hole boolean, points array<struct<x:int,y:int>>")

    def kept(a_t=1.0, a_h=1.0, holes=8, keep=(), exclude=()):
        params = spark.createDataFrame(
            [("s", a_t, a_h, holes, list(keep), list(exclude), 64.0, 64.0)],
            "slide_id string, a_t double, a_h double, max_n_holes int, keep_ids array<int>, exclude_ids array<int>, ds_x double, ds_y double",
        )
        return {(r.region_id, r.ring_id) for r in segmentation.chosen_rings(rings, params).collect()}

    first = {(0, 0), (0, 1), (0, 2), (0, 3)}
    # Region 1 is exactly as large as the limit and region 3 is all hole.
    assert kept() == first | {(2, 0)}
    assert kept(holes=2) == first - {(0, 3)} | {(2, 0)}
    assert kept(a_h=2.0) == {(0, 0), (0, 2), (2, 0)}
    assert kept(a_t=1600 / 64) == set(), "all holes are taken off before a region is judged"
    assert kept(keep=[1]) == {(2, 0)}, "numbers count the regions that are large enough"
    assert kept(keep=[0, 1], exclude=[1]) == first
