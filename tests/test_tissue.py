"""Tiling and containment: hand-worked shapes and a brute-force check on the tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import load
from tessera.operators import geometry as geo
from tessera.plans import tissue

SCHEMA = "slide_id string, region_id int, ring_id int, is_hole boolean, points array<struct<x:int,y:int>>"


def _rings(spark, rings):
    """Made-up tissue rings for the test, all on one slide ``s``."""
    rows = [("s", reg, ring, ring != 0, [{"x": x, "y": y} for x, y in pts]) for reg, ring, pts in rings]
    return spark.createDataFrame(rows, SCHEMA)


def test_distinct_points_on_both_sides_of_zero(spark):
    points = [(0, 0), (0, -1), (-1, 0), (-1, -1), (1, -1), (0, -1), (2**31 - 1, -(2**31)), (-(2**31), 2**31 - 1)]
    counted = _rings(spark, [(0, 0, points)]).select(geo.distinct_point_count(F.col("points"))).first()
    assert counted[0] == 7


def _on_segment(px, py, x1, y1, x2, y2):
    cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
    return cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)


def _inside(px, py, pts):
    n = len(pts)
    on = any(_on_segment(px, py, *pts[i], *pts[(i + 1) % n]) for i in range(n))
    c = 0
    for i in range(n):
        (x1, y1), (x2, y2) = pts[i], pts[(i + 1) % n]
        if (y1 <= py < y2) or (y2 <= py < y1):
            xc = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
            if xc > px:
                c += 1
    return on, c % 2 == 1


def test_patches_in_tissue_brute_force(spark, small):
    rings = load(small, "tissue_contours").drop_duplicates(["slide_id", "region_id", "ring_id"])
    outlines = {
        (r.slide_id, r.region_id): [(p["x"], p["y"]) for p in r.points]
        for r in rings[rings.ring_id == 0].itertuples()
    }
    got = tissue.patches_in_tissue(spark, small).toPandas()
    assert len(got) > 0
    sample = got.sample(n=min(400, len(got)), random_state=0)
    for r in sample.itertuples():
        pts = outlines[(r.slide_id, r.region_id)]
        test = lambda dx, dy: any(_inside(r.x + dx, r.y + dy, pts))
        assert r.basic == test(0, 0)
        assert r.center == test(128, 128)
        four = [test(128 + a, 128 + b) for a in (-64, 64) for b in (-64, 64)]
        assert r.four_pt == any(four)
        assert r.four_pt_hard == all(four)


def test_candidates_are_not_shuffled(spark, small):
    """Candidates are made after the last exchange; only ranges of columns are sent between tasks."""
    plan = tissue.patches_in_tissue(spark, small)._jdf.queryExecution().executedPlan().toString()
    after = plan[: plan.index("Generate")]
    assert "Exchange" not in after and "Aggregate" not in after


def test_exclude_holes_brute_force(spark, small):
    rings = load(small, "tissue_contours").drop_duplicates(["slide_id", "region_id", "ring_id"])
    got = tissue.exclude_holes(spark, small).toPandas()
    holes = rings[rings.is_hole]
    for r in got.itertuples():
        mine = holes[(holes.slide_id == r.slide_id) & (holes.region_id == r.region_id)]
        hits = []
        for h in mine.itertuples():
            on, inside = _inside(r.x + 128, r.y + 128, [(p["x"], p["y"]) for p in h.points])
            if inside and not on:
                hits.append(h.ring_id)
        assert hits and min(hits) == r.ring_id


def test_tissue_mask_island_survives(spark):
    rings = _rings(spark, [
        (0, 0, [(0, 0), (2560, 0), (2560, 2560), (0, 2560)]),
        (0, 1, [(512, 512), (2048, 512), (2048, 2048), (512, 2048)]),
        (1, 0, [(1024, 1024), (1536, 1024), (1536, 1536), (1024, 1536)]),
    ])
    got = tissue.tissue_cell_counts(rings).collect()
    assert [(r.slide_id, r.n_tissue_cells) for r in got] == [("s", 100 - 36 + 4)]


def test_cells_on_the_edge_of_a_hole_stay(spark):
    """Painted cells come as one run for each side of a hole, whose edge runs through the centres of cells."""
    rings = _rings(spark, [
        (0, 0, [(0, 0), (2560, 0), (2560, 2560), (0, 2560)]),
        (0, 1, [(640, 640), (1664, 640), (1664, 1664), (640, 1664)]),
    ])
    got = sorted((r.j, r.i0, r.i1) for r in tissue.tissue_runs(rings).collect())
    assert got == sorted([(j, 0, 9) for j in (0, 1, 2, 6, 7, 8, 9)] + [(j, a, b) for j in (3, 4, 5) for a, b in ((0, 2), (6, 9))])
