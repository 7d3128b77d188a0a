"""Raster jobs on stored pixel tiles: saturation, neighbourhood filters, masks,
closing, connected regions and tile statistics.

A raster is stored as tiles (``raster_blocks``): tile (bx, by) covers pixels
x = tile·bx .. + w − 1, y = tile·by .. + h − 1, bytes row-major RGB. Pixel
work stays in NumPy on whole tiles inside Arrow-batched tasks.

Neighbourhood filters need pixels from adjacent tiles. Tiles are grouped into
square blocks, and only the tiles along a block's border are also sent to the
blocks beside it (a halo exchange). Each group computes results for its own
tiles. Where no tile lies beyond, the raster ends and the filters apply their
edge rules; a tile missing inside a raster reads as black and gives no results.
One exchange covers the 7×7 median (3 px) and the 4×4 closing (4 px) together,
because a tile is wider than their combined reach.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.components import min_label_components

TILE = 32
# Tiles along one side of a block.
BLOCK_TILES = 16
MEDIAN_SIZE = 7
MASK_THRESHOLD = 8
CLOSE_SIZE = 4


def unique_tiles(blocks: DataFrame) -> DataFrame:
    """One row per (slide, level, bx, by); stored copies are dropped."""
    return blocks.dropDuplicates(["slide_id", "level", "bx", "by"])


def tile_rgb(data: bytes, w: int, h: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8)[: w * h * 3].reshape(h, w, 3)


def saturation(rgb: np.ndarray) -> np.ndarray:
    """HSV saturation scaled to 0–255: round(255 (max − min) / max), halves up, 0 for black."""
    mx = rgb.max(axis=-1).astype(np.int64)
    mn = rgb.min(axis=-1).astype(np.int64)
    num = 2 * 255 * (mx - mn) + mx
    den = 2 * np.maximum(mx, 1)
    return np.where(mx == 0, 0, num // den).astype(np.int64)


def median_filter(values: np.ndarray, size: int = MEDIAN_SIZE) -> np.ndarray:
    """size × size median with edge replication."""
    r = size // 2
    padded = np.pad(values, r, mode="edge")
    windows = sliding_window_view(padded, (size, size))
    # Row by row, so that the copied windows stay small.
    return np.stack([np.median(row.reshape(len(row), -1), axis=-1) for row in windows]).astype(np.int64)


def _shift_reduce(mask: np.ndarray, offsets, fill: bool, reducer) -> np.ndarray:
    lo = -min(offsets)
    hi = max(offsets)
    padded = np.pad(mask, ((lo, hi), (lo, hi)), constant_values=fill)
    h, w = mask.shape
    out = None
    for dy in offsets:
        for dx in offsets:
            part = padded[lo + dy: lo + dy + h, lo + dx: lo + dx + w]
            out = part.copy() if out is None else reducer(out, part)
    return out


def close_mask(mask: np.ndarray, size: int = CLOSE_SIZE) -> np.ndarray:
    """Dilate then erode with a size × size square anchored at size div 2.

    Offsets run from −(size div 2) to size − 1 − size div 2, so even sizes are
    off centre. Pixels outside the array are ignored by both steps.
    """
    a = size // 2
    offsets = list(range(-a, size - a))
    dilated = _shift_reduce(mask, offsets, False, np.logical_or)
    return _shift_reduce(dilated, offsets, True, np.logical_and)


EIGHT = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
FOUR = [(0, 0), (-1, 0), (1, 0), (0, -1), (0, 1)]


def local_components(mask: np.ndarray, steps=EIGHT) -> np.ndarray:
    """Connected component labels of a mask (−1 for background): the flat index of
    each component's first pixel. 8-connected by default, 4 with ``FOUR``. Labels
    spread to neighbours and along labels of labels, so winding shapes take few rounds."""
    h, w = mask.shape
    none = h * w
    labels = np.where(mask, np.arange(none).reshape(h, w), none)
    while True:
        padded = np.pad(labels, 1, constant_values=none)
        best = np.minimum.reduce([padded[1 + dy: 1 + dy + h, 1 + dx: 1 + dx + w] for dy, dx in steps])
        best = np.where(mask, best, none)
        if np.array_equal(best, labels):
            return np.where(mask, labels, -1)
        top = np.append(best.ravel(), none)
        np.minimum.at(top, labels[mask], best[mask])
        labels = top[top][:-1].reshape(h, w)


PARAM_COLUMNS = ("mthresh", "sthresh", "close")


class Block:
    """The tiles of one block and those around it, assembled into one array.

    ``crop`` cuts an array down to the block's own pixels, which start at (``x0``, ``y0``);
    ``stored`` marks those that have a tile.
    """

    def __init__(self, tiles: pd.DataFrame, own: pd.Series):
        left, top = TILE * int(tiles.bx.min()), TILE * int(tiles.by.min())
        width, height = int((TILE * tiles.bx + tiles.w).max()) - left, int((TILE * tiles.by + tiles.h).max()) - top
        self.rgb = np.zeros((height, width, 3), dtype=np.uint8)
        stored = np.zeros((height, width), dtype=bool)
        for r in tiles.itertuples():
            y, x = TILE * int(r.by) - top, TILE * int(r.bx) - left
            self.rgb[y: y + int(r.h), x: x + int(r.w)] = tile_rgb(r.data, int(r.w), int(r.h))
            stored[y: y + int(r.h), x: x + int(r.w)] = True
        mine = tiles[own]
        self.x0, self.y0 = TILE * int(mine.bx.min()), TILE * int(mine.by.min())
        self._rows = slice(self.y0 - top, int((TILE * mine.by + mine.h).max()) - top)
        self._columns = slice(self.x0 - left, int((TILE * mine.bx + mine.w).max()) - left)
        self.stored = self.crop(stored)
        self.params = {c: int(mine[c].iloc[0]) for c in PARAM_COLUMNS if c in mine and not pd.isna(mine[c].iloc[0])}

    def crop(self, arr: np.ndarray) -> np.ndarray:
        return arr[self._rows, self._columns]


def _by_block(tiles: DataFrame, fn, schema: T.StructType, side: int = BLOCK_TILES) -> DataFrame:
    """Apply ``fn(block) -> DataFrame`` to every block of ``side`` × ``side`` tiles.

    Per-slide filter parameters (``mthresh``, ``sthresh``, ``close``) ride along
    when the tiles carry them.
    """
    extra = [c for c in PARAM_COLUMNS if c in tiles.columns]
    near = F.array_distinct(F.array(*[
        F.struct(F.floor((F.col("bx") + dx) / side).alias("gx"), F.floor((F.col("by") + dy) / side).alias("gy"))
        for dy, dx in EIGHT
    ]))
    sent = tiles.select("slide_id", "level", "bx", "by", "w", "h", "data", *extra, F.explode(near).alias("_g")).filter(
        "_g.gx >= 0 AND _g.gy >= 0"
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        own = (pdf.bx // side == pdf.gx) & (pdf.by // side == pdf.gy)
        if not own.any():
            return pd.DataFrame({f.name: pd.Series(dtype=object) for f in schema.fields})
        out = fn(Block(pdf, own))
        out.insert(0, "slide_id", pdf.slide_id.iloc[0])
        return out

    return sent.select("*", "_g.*").drop("_g").groupBy("slide_id", "level", "gx", "gy").applyInPandas(run, schema)


def _closed(block: Block):
    """Median saturation, mask and closed mask; per-slide parameters when present
    (a median size below 3 or a closing size of 0 or less skips that step)."""
    size = block.params.get("mthresh", MEDIAN_SIZE)
    threshold = block.params.get("sthresh", MASK_THRESHOLD)
    close = block.params.get("close", CLOSE_SIZE)
    sat = saturation(block.rgb)
    med = median_filter(sat, size) if size >= 3 else sat
    mask = med > threshold
    return med, mask, close_mask(mask, close) if close > 0 else mask


MEDIAN_SCHEMA = T.StructType([
    T.StructField("slide_id", T.StringType()), T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()), T.StructField("med", T.IntegerType()),
])


def median_pixels(tiles: DataFrame, side: int = BLOCK_TILES) -> DataFrame:
    """7×7 median of saturation for every pixel, edges replicated at the raster border."""

    def fn(block):
        ys, xs = np.nonzero(block.stored)
        med = block.crop(median_filter(saturation(block.rgb)))[ys, xs]
        return pd.DataFrame({"x": xs + block.x0, "y": ys + block.y0, "med": med}).astype("int32")

    return _by_block(tiles, fn, MEDIAN_SCHEMA, side)


MASK_STATS_SCHEMA = T.StructType([
    T.StructField("slide_id", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("n_mask", T.LongType()),
    T.StructField("n_closed", T.LongType()),
])


def mask_statistics(tiles: DataFrame) -> DataFrame:
    """Per block and median value: pixel count, and counts in the mask before and after closing."""

    def fn(block):
        med, mask, closed = (block.crop(a)[block.stored] for a in _closed(block))
        frame = pd.DataFrame({"value": med, "m": mask.astype(np.int64), "c": closed.astype(np.int64)})
        agg = frame.groupby("value").agg(n=("m", "size"), n_mask=("m", "sum"), n_closed=("c", "sum")).reset_index()
        agg["value"] = agg["value"].astype("int32")
        return agg.astype({"n": "int64", "n_mask": "int64", "n_closed": "int64"})

    return _by_block(tiles, fn, MASK_STATS_SCHEMA)


COMPONENT_SCHEMA = T.StructType([
    T.StructField("slide_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("comp", T.LongType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("min_x", T.IntegerType()),
    T.StructField("min_y", T.IntegerType()),
    T.StructField("max_x", T.IntegerType()),
    T.StructField("max_y", T.IntegerType()),
    T.StructField("first_y", T.IntegerType()),
    T.StructField("first_x", T.IntegerType()),
])


def component_pieces(tiles: DataFrame, with_pixels: bool = False, background: bool = False,
                     with_boundary: bool = False, side: int = BLOCK_TILES) -> DataFrame:
    """Per block: its local 8-connected pieces of the closed mask (``kind = piece``
    with size, box and first pixel) and its foreground border pixels with their
    piece (``kind = border``) for stitching pieces across seams.

    A piece id encodes the block and the local label, unique within a slide. With
    ``with_pixels`` every foreground pixel is also listed (``kind = pixel``);
    with ``with_boundary`` the pixels with a background 8-neighbour or on the
    raster edge (``kind = boundary``). With ``background`` the pieces are the
    4-connected pieces of the background instead.
    """

    def fn(block):
        _, _, closed = _closed(block)
        mask = block.crop(~closed if background else closed) & block.stored
        labels = local_components(mask, FOUR if background else EIGHT)
        ys, xs = np.nonzero(mask)
        first_id = ((block.y0 // TILE // side) * (1 << 20) + block.x0 // TILE // side) * (1 << 20)
        pixels = pd.DataFrame({"comp": first_id + labels[ys, xs], "x": xs + block.x0, "y": ys + block.y0})
        # Pixels are in row order, so the first of a piece is its topmost, then leftmost.
        pieces = pixels.groupby("comp", as_index=False).agg(
            n=("x", "size"), min_x=("x", "min"), min_y=("y", "min"), max_x=("x", "max"), max_y=("y", "max"),
            first_y=("y", "first"), first_x=("x", "first"),
        )
        h, w = mask.shape
        parts = [
            pieces.assign(kind="piece"),
            pixels[(ys == 0) | (ys == h - 1) | (xs == 0) | (xs == w - 1)].assign(kind="border"),
        ]
        if with_boundary:
            inner = _shift_reduce(closed, (-1, 0, 1), False, np.logical_and)
            parts.append(pixels[~block.crop(inner)[ys, xs]].assign(kind="boundary"))
        if with_pixels:
            parts.append(pixels.assign(kind="pixel"))
        names = COMPONENT_SCHEMA.names[1:]
        return pd.concat(parts).reindex(columns=names).astype({c: "Int64" for c in names if c != "kind"})

    return _by_block(tiles, fn, COMPONENT_SCHEMA, side)


def stitched_labels(pieces: DataFrame, steps=EIGHT) -> DataFrame:
    """Join the pieces that touch across block seams: ``slide_id``, ``comp`` and ``label``, the smallest piece id of the region."""
    border = pieces.filter(F.col("kind") == "border").select("slide_id", "comp", "x", "y")
    moves = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dy, dx in steps if (dy, dx) != (0, 0)])
    probes = border.select("slide_id", F.col("comp").alias("a"), F.explode(moves).alias("_d"), "x", "y").select(
        "slide_id", "a", (F.col("x") + F.col("_d.dx")).alias("x"), (F.col("y") + F.col("_d.dy")).alias("y")
    )
    edges = probes.join(border.withColumnRenamed("comp", "b"), ["slide_id", "x", "y"]).filter(F.col("a") != F.col("b"))
    vertices = pieces.filter(F.col("kind") == "piece").select("slide_id", F.col("comp").alias("v"))
    return min_label_components(vertices, edges.select("slide_id", "a", "b")).withColumnRenamed("v", "comp")


# Clockwise 8-neighbourhood in image coordinates (y grows downwards), starting west.
CLOCKWISE = [(-1, 0), (-1, -1), (0, -1), (1, -1), (1, 0), (1, 1), (0, 1), (-1, 1)]


def moore_trace(boundary: set, start: tuple, back: tuple) -> list[tuple]:
    """Ring of boundary-pixel centres by Moore-neighbour tracing.

    ``boundary`` holds the region's pixels that touch the background; the first
    foreground pixel met while turning clockwise from the background pixel
    ``back`` always touches the background, so the boundary set is enough. The
    trace ends when it re-enters ``start`` from ``back`` again.
    """
    ring = [start]
    p, b = start, back
    first_move = None
    for _ in range(8 * len(boundary) + 8):
        d = (b[0] - p[0], b[1] - p[1])
        k = CLOCKWISE.index(d)
        nxt = None
        for i in range(1, 9):
            dx, dy = CLOCKWISE[(k + i) % 8]
            q = (p[0] + dx, p[1] + dy)
            if q in boundary:
                pdx, pdy = CLOCKWISE[(k + i - 1) % 8]
                nxt, b = q, (p[0] + pdx, p[1] + pdy)
                break
        if nxt is None:
            return ring
        if first_move is None:
            first_move = (nxt, b)
        elif p == start and (nxt, b) == first_move:
            ring.pop()
            return ring
        ring.append(nxt)
        p = nxt
    return ring
