"""Raster jobs checked against whole-raster NumPy computations."""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
import pytest

from helpers import load
from pyspark.sql import functions as F
from tessera.operators import raster as rs
from tessera.plans import raster


def _rasters(base):
    tiles = load(base, "raster_blocks").drop_duplicates(["slide_id", "level", "bx", "by"])
    out = {}
    for slide, g in tiles.groupby("slide_id"):
        w = int((32 * g.bx + g.w).max())
        h = int((32 * g.by + g.h).max())
        img = np.zeros((h, w, 3), dtype=np.int64)
        for r in g.itertuples():
            px = np.frombuffer(r.data, dtype=np.uint8)[: r.w * r.h * 3].reshape(r.h, r.w, 3)
            img[32 * r.by: 32 * r.by + r.h, 32 * r.bx: 32 * r.bx + r.w] = px
        out[slide] = img
    return out


def _sat(img):
    mx, mn = img.max(axis=2), img.min(axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        v = np.floor(255.0 * (mx - mn) / mx + 0.5)
    return np.where(mx == 0, 0, v).astype(np.int64)


def _median(a):
    p = np.pad(a, 3, mode="edge")
    out = np.zeros_like(a)
    for y in range(a.shape[0]):
        for x in range(a.shape[1]):
            out[y, x] = np.median(p[y: y + 7, x: x + 7])
    return out


def _close(mask):
    h, w = mask.shape
    d = np.zeros_like(mask)
    for y in range(h):
        for x in range(w):
            d[y, x] = mask[max(0, y - 2): y + 2, max(0, x - 2): x + 2].any()
    e = np.zeros_like(mask)
    for y in range(h):
        for x in range(w):
            e[y, x] = d[max(0, y - 2): y + 2, max(0, x - 2): x + 2].all()
    return e


@pytest.fixture(scope="module")
def reference(small):
    rasters = _rasters(small)
    out = {}
    for slide, img in list(rasters.items())[:3]:
        sat = _sat(img)
        med = _median(sat)
        mask = med > 8
        out[slide] = (img, sat, med, mask, _close(mask))
    return out


def test_saturation_and_median(spark, small, reference):
    sat = raster.saturation(spark, small).toPandas()
    med = raster.median_filter(spark, small).toPandas()
    for slide, (img, s, m, _, _) in reference.items():
        got = sat[sat.slide_id == slide]
        assert len(got) == img.shape[0] * img.shape[1]
        assert (s[got.y, got.x] == got.sat).all()
        gm = med[med.slide_id == slide]
        assert (m[gm.y, gm.x] == gm.med).all()


def test_mask_counts(spark, small, reference):
    thr = {r.slide_id: r for r in raster.threshold_mask(spark, small).collect()}
    close = {r.slide_id: r for r in raster.close_mask(spark, small).collect()}
    for slide, (img, _, _, mask, closed) in reference.items():
        assert thr[slide].n_pixels == img.shape[0] * img.shape[1]
        assert thr[slide].n_foreground == mask.sum()
        assert (thr[slide].width, thr[slide].height) == (img.shape[1], img.shape[0])
        assert close[slide].n_before == mask.sum()
        assert close[slide].n_after == closed.sum()


def test_otsu(spark, small, reference):
    got = {r.slide_id: r for r in raster.otsu_threshold(spark, small).collect()}
    for slide, (_, _, med, _, _) in reference.items():
        v = med.ravel()
        best_t, best = 0, -1.0
        for t in range(256):
            a, b = v[v <= t], v[v > t]
            var = 0.0 if len(a) == 0 or len(b) == 0 else (len(a) / len(v)) * (len(b) / len(v)) * (a.mean() - b.mean()) ** 2
            if var > best + 1e-12:
                best, best_t = var, t
        assert got[slide].threshold == best_t
        assert got[slide].n_foreground == (v > best_t).sum()


def _components(mask):
    h, w = mask.shape
    seen = np.zeros_like(mask, dtype=bool)
    regions = []
    for y in range(h):
        for x in range(w):
            if mask[y, x] and not seen[y, x]:
                q = deque([(y, x)])
                seen[y, x] = True
                pts = []
                while q:
                    cy, cx = q.popleft()
                    pts.append((cy, cx))
                    for dy in (-1, 0, 1):
                        for dx in (-1, 0, 1):
                            ny, nx = cy + dy, cx + dx
                            if 0 <= ny < h and 0 <= nx < w and mask[ny, nx] and not seen[ny, nx]:
                                seen[ny, nx] = True
                                q.append((ny, nx))
                ys = [p[0] for p in pts]
                xs = [p[1] for p in pts]
                regions.append((len(pts), min(xs), min(ys), max(xs), max(ys)))
    return regions


def test_label_tissue_components(spark, small, reference):
    got = raster.label_tissue_components(spark, small).toPandas()
    for slide, (_, _, _, _, closed) in reference.items():
        exp = _components(closed)
        g = got[got.slide_id == slide].sort_values("region_id")
        assert list(zip(g.n_pixels, g.min_x, g.min_y, g.max_x, g.max_y)) == exp


@pytest.mark.parametrize("side", [1, 5])
def test_block_borders_change_nothing(spark, small, reference, side):
    tiles = rs.unique_tiles(spark.read.parquet(f"{small}/raster_blocks.parquet"))
    med = rs.median_pixels(tiles, side).toPandas()
    pieces = rs.component_pieces(tiles, side=side).checkpoint()
    regions = pieces.filter("kind = 'piece'").join(rs.stitched_labels(pieces), ["slide_id", "comp"]).groupBy(
        "slide_id", "label"
    ).agg(F.sum("n").alias("n")).toPandas()
    for slide, (_, _, m, _, closed) in reference.items():
        got = med[med.slide_id == slide]
        assert len(got) == m.size and (m[got.y, got.x] == got.med).all()
        assert sorted(regions[regions.slide_id == slide].n) == sorted(r[0] for r in _components(closed))


def test_missing_tile_gives_no_pixels(spark, small, reference):
    slide = next(iter(reference))
    tiles = rs.unique_tiles(spark.read.parquet(f"{small}/raster_blocks.parquet")).filter(F.col("slide_id") == slide)
    got = rs.median_pixels(tiles.filter("NOT (bx = 1 AND by = 1)")).toPandas()
    assert len(got) == reference[slide][1].size - rs.TILE ** 2
    assert not ((got.x // rs.TILE == 1) & (got.y // rs.TILE == 1)).any()


def test_tile_statistics_and_resize(spark, small, reference):
    resized = raster.resize_raster(spark, small).toPandas()
    crops = raster.read_regions(spark, small).toPandas()
    for slide, (img, _, _, _, _) in reference.items():
        h2, w2 = img.shape[0] // 2, img.shape[1] // 2
        s = img[: 2 * h2, : 2 * w2]
        exp = (s[0::2, 0::2] + s[1::2, 0::2] + s[0::2, 1::2] + s[1::2, 1::2] + 2) // 4
        g = resized[resized.slide_id == slide]
        assert len(g) == h2 * w2
        assert (exp[g.y, g.x, 0] == g.r).all() and (exp[g.y, g.x, 2] == g.b).all()
        c = crops[crops.slide_id == slide]
        for r in c.itertuples():
            part = img[r.cy: r.cy + 48, r.cx: r.cx + 48]
            assert r.sum_g == part[..., 1].sum()
            assert r.n_outside == 48 * 48 - part.shape[0] * part.shape[1]


def test_tile_filters_match_pixel_counts(spark, small):
    blank, share, norm = [
        job(spark, small).toPandas().set_index(["slide_id", "bx", "by"])
        for job in (raster.blank_patch_filter, raster.pixel_fraction_filter, raster.normalize_patches)
    ]
    tiles = load(small, "raster_blocks").drop_duplicates(["slide_id", "bx", "by"])
    assert len(blank) == len(share) == len(norm) == len(tiles)
    for t in tiles.itertuples():
        key = (t.slide_id, t.bx, t.by)
        px = np.frombuffer(t.data, np.uint8).reshape(-1, 3).astype(float)
        high, low = px.max(axis=1), px.min(axis=1)
        saturation = np.floor(255 * (high - low) / np.maximum(high, 1) + 0.5).mean()
        means = px.mean(axis=0)
        b, s, n = blank.loc[key], share.loc[key], norm.loc[key]
        assert np.isclose(b.mean_sat, saturation) and np.allclose([b.mean_r, b.mean_g, b.mean_b], means)
        assert (b.white, b.black) == (saturation < 5, (means < 40).all()) and b.keep == (not b.white and not b.black)
        dark, light = (px < 20).all(axis=1).mean(), (px > 220).all(axis=1).mean()
        assert np.allclose([s.black_share, s.white_share], [dark, light]) and (s.black, s.white) == (dark > 0.05, light > 0.2)
        assert np.allclose([n.n_r, n.n_g, n.n_b], (means / 255 - [0.485, 0.456, 0.406]) / [0.229, 0.224, 0.225])


def test_pixel_rows_are_handed_on_early():
    """A stage that makes a row for each pixel doesn't collect the pixels of a whole batch of tiles."""
    tiles = pd.DataFrame({"slide_id": "s", "bx": range(100), "by": 0, "w": 32, "h": 32, "data": [bytes(32 * 32 * 3)] * 100})
    seen = []

    class Tiles:
        def mapInPandas(self, run, schema):
            seen.extend(len(rows) for rows in run(iter([tiles])))

    raster._per_tile(Tiles(), lambda r, rgb: pd.DataFrame({"bx": r.bx, "sat": rs.saturation(rgb).ravel()}), raster.SAT_SCHEMA)
    assert sum(seen) == 100 * 32 * 32 and max(seen) <= raster.ROWS_HELD


def test_halved_pixels_are_handed_on_early(monkeypatch):
    """Halving a raster also passes its rows on before a whole batch of tiles is done."""
    tiles = pd.DataFrame({"slide_id": "s", "bx": range(300), "by": 0, "w": 32, "h": 32, "data": [bytes(32 * 32 * 3)] * 300})
    seen = []

    class Tiles:
        def mapInPandas(self, run, schema):
            seen.extend(len(rows) for rows in run(iter([tiles])))

    monkeypatch.setattr(raster, "_tiles", lambda spark, base: Tiles())
    raster.resize_raster(None, "")
    assert sum(seen) == 300 * 16 * 16 and max(seen) <= raster.ROWS_HELD
