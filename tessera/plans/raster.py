"""Jobs over stored raster tiles: saturation, median filter, tissue masks, Otsu
thresholds, closing, connected tissue regions and per-tile statistics."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import raster as rs
from tessera.operators.pixels import NORM_MEAN, NORM_STD
from tessera.sources.tables import read_table

WHITE_SAT = 5
BLACK_RGB = 40
NEAR_BLACK = 20
NEAR_WHITE = 220
BLACK_SHARE = 0.05
WHITE_SHARE = 0.2
CROP = 48
# Rows that a task holds before it hands them on.
ROWS_HELD = 32_768


def _tiles(spark, base):
    return rs.unique_tiles(read_table(spark, base, "raster_blocks", ["slide_id", "level", "bx", "by", "w", "h", "data"]))


def _per_tile(tiles: DataFrame, fn, schema: T.StructType) -> DataFrame:
    """Apply ``fn(row, rgb) -> DataFrame`` to every tile in Arrow batches. A tile can give a row for each pixel, so rows are
    handed on as soon as there are ``ROWS_HELD``."""

    def run(frames):
        for pdf in frames:
            parts, held = [], 0
            for r in pdf.itertuples(index=False):
                out = fn(r, rs.tile_rgb(r.data, int(r.w), int(r.h)))
                if len(out):
                    parts.append(out)
                    held += len(out)
                if held >= ROWS_HELD:
                    yield pd.concat(parts, ignore_index=True)
                    parts, held = [], 0
            if parts:
                yield pd.concat(parts, ignore_index=True)

    return tiles.mapInPandas(run, schema)


SAT_SCHEMA = T.StructType([
    T.StructField("slide_id", T.StringType()), T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()), T.StructField("sat", T.IntegerType()),
])


def saturation(spark: SparkSession, base: str) -> DataFrame:
    """Per-pixel HSV saturation (0–255) of every stored raster."""

    def fn(r, rgb):
        sat = rs.saturation(rgb)
        ys, xs = np.mgrid[0: sat.shape[0], 0: sat.shape[1]]
        return pd.DataFrame({
            "slide_id": r.slide_id,
            "x": (xs + rs.TILE * r.bx).ravel().astype("int32"),
            "y": (ys + rs.TILE * r.by).ravel().astype("int32"),
            "sat": sat.ravel().astype("int32"),
        })

    return _per_tile(_tiles(spark, base), fn, SAT_SCHEMA)


def median_filter(spark: SparkSession, base: str) -> DataFrame:
    """7×7 median of saturation per pixel, edge pixels replicated at the raster border."""
    return rs.median_pixels(_tiles(spark, base))


def _raster_sizes(tiles: DataFrame) -> DataFrame:
    return tiles.groupBy("slide_id").agg(
        F.max(rs.TILE * F.col("bx") + F.col("w")).cast("int").alias("width"),
        F.max(rs.TILE * F.col("by") + F.col("h")).cast("int").alias("height"),
    )


def _histograms(spark, base, close: int = rs.CLOSE_SIZE):
    tiles = _tiles(spark, base)
    return tiles, value_histogram(tiles, close)


def value_histogram(tiles: DataFrame, close: int = rs.CLOSE_SIZE) -> DataFrame:
    """Per slide and median value: its pixels, and those in the mask before and after closing."""
    return rs.mask_statistics(tiles.withColumn("close", F.lit(close))).groupBy("slide_id", "value").agg(
        F.sum("n").alias("n"), F.sum("n_mask").alias("n_mask"), F.sum("n_closed").alias("n_closed")
    )


def threshold_mask(spark: SparkSession, base: str) -> DataFrame:
    """Foreground pixels per raster: median saturation strictly above 8."""
    tiles, hist = _histograms(spark, base, close=0)
    counts = hist.groupBy("slide_id").agg(
        F.sum("n").cast("long").alias("n_pixels"), F.sum("n_mask").cast("long").alias("n_foreground")
    )
    return _raster_sizes(tiles).join(counts, "slide_id").select("slide_id", "width", "height", "n_pixels", "n_foreground")


def otsu_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Per slide, the smallest threshold on median saturation that maximises the
    between-class variance, and the pixels above it."""
    _, hist = _histograms(spark, base, close=0)
    fg = hist.join(best_thresholds(hist), "slide_id").groupBy("slide_id", "threshold").agg(
        F.sum(F.when(F.col("value") > F.col("threshold"), F.col("n")).otherwise(0)).cast("long").alias("n_foreground")
    )
    return fg.select("slide_id", "threshold", "n_foreground")


def best_thresholds(hist: DataFrame) -> DataFrame:
    """Otsu's threshold for each slide's histogram (``slide_id``, ``value``, ``n``); 0 where all values are equal."""
    upto = Window.partitionBy("slide_id").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("slide_id")
    h = hist.select(
        "slide_id", "value", "n",
        F.sum("n").over(upto).alias("_na"), F.sum(F.col("value") * F.col("n")).over(upto).alias("_sa"),
        F.sum("n").over(whole).alias("_n"), F.sum(F.col("value") * F.col("n")).over(whole).alias("_s"),
    )
    wa = F.col("_na") / F.col("_n")
    ma = F.col("_sa") / F.col("_na")
    mb = (F.col("_s") - F.col("_sa")) / (F.col("_n") - F.col("_na"))
    var = F.when((F.col("_na") == 0) | (F.col("_na") == F.col("_n")), F.lit(0.0)).otherwise(
        wa * (1 - wa) * (ma - mb) * (ma - mb)
    )
    h = h.withColumn("_var", var)
    best = h.groupBy("slide_id").agg(
        F.max("_var").alias("_vmax"),
        F.min_by("value", F.struct((-F.col("_var")).alias("v"), F.col("value").alias("t"))).alias("_t"),
    )
    return best.select("slide_id", F.when(F.col("_vmax") > 0, F.col("_t")).otherwise(F.lit(0)).cast("int").alias("threshold"))


def close_mask(spark: SparkSession, base: str) -> DataFrame:
    """Foreground counts per slide before and after closing with a 4×4 square."""
    _, hist = _histograms(spark, base)
    return hist.groupBy("slide_id").agg(
        F.sum("n_mask").cast("long").alias("n_before"), F.sum("n_closed").cast("long").alias("n_after")
    )


def label_tissue_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected tissue regions (8-connected, across tile seams) of each raster's
    closed mask, numbered by topmost then leftmost pixel, with size and box."""
    pieces = rs.component_pieces(_tiles(spark, base)).checkpoint()
    joined = pieces.filter(F.col("kind") == "piece").join(rs.stitched_labels(pieces), ["slide_id", "comp"])
    regions = joined.groupBy("slide_id", "label").agg(
        F.sum("n").alias("n_pixels"),
        F.min("min_x").alias("min_x"), F.min("min_y").alias("min_y"),
        F.max("max_x").alias("max_x"), F.max("max_y").alias("max_y"),
        F.min(F.struct("first_y", "first_x")).alias("_first"),
    )
    order = Window.partitionBy("slide_id").orderBy(F.col("_first.first_y"), F.col("_first.first_x"))
    return regions.select(
        "slide_id", (F.row_number().over(order) - 1).cast("int").alias("region_id"),
        F.col("n_pixels").cast("long"),
        F.col("min_x").cast("int"), F.col("min_y").cast("int"), F.col("max_x").cast("int"), F.col("max_y").cast("int"),
    )


TILE_STATS_SCHEMA = T.StructType([
    T.StructField("slide_id", T.StringType()), T.StructField("bx", T.IntegerType()), T.StructField("by", T.IntegerType()),
    T.StructField("mean_sat", T.DoubleType()), T.StructField("mean_r", T.DoubleType()),
    T.StructField("mean_g", T.DoubleType()), T.StructField("mean_b", T.DoubleType()),
    T.StructField("black_share", T.DoubleType()), T.StructField("white_share", T.DoubleType()),
])


def tile_statistics(tiles: DataFrame) -> DataFrame:
    """Per tile: mean saturation, channel means and the shares of near-black and near-white pixels."""

    def fn(r, rgb):
        px = rgb.reshape(-1, 3).astype(np.int64)
        means = px.mean(axis=0)
        return pd.DataFrame({
            "slide_id": [r.slide_id], "bx": [int(r.bx)], "by": [int(r.by)],
            "mean_sat": [float(rs.saturation(rgb).mean())],
            "mean_r": [float(means[0])], "mean_g": [float(means[1])], "mean_b": [float(means[2])],
            "black_share": [float((px < NEAR_BLACK).all(axis=1).mean())],
            "white_share": [float((px > NEAR_WHITE).all(axis=1).mean())],
        })

    return _per_tile(tiles, fn, TILE_STATS_SCHEMA)


def blank_patch_filter(spark: SparkSession, base: str) -> DataFrame:
    """Flags tiles that are white background (mean saturation < 5) or black (all channel means < 40)."""
    s = tile_statistics(_tiles(spark, base))
    white = F.col("mean_sat") < WHITE_SAT
    black = (F.col("mean_r") < BLACK_RGB) & (F.col("mean_g") < BLACK_RGB) & (F.col("mean_b") < BLACK_RGB)
    return s.select(
        "slide_id", "bx", "by", "mean_sat", "mean_r", "mean_g", "mean_b",
        white.alias("white"), black.alias("black"), (~white & ~black).alias("keep"),
    )


def pixel_fraction_filter(spark: SparkSession, base: str) -> DataFrame:
    """Flags tiles with too large a share of near-black (> 5%) or near-white (> 20%) pixels."""
    s = tile_statistics(_tiles(spark, base))
    return s.select(
        "slide_id", "bx", "by", "black_share", "white_share",
        (F.col("black_share") > BLACK_SHARE).alias("black"), (F.col("white_share") > WHITE_SHARE).alias("white"),
    )


def normalize_patches(spark: SparkSession, base: str) -> DataFrame:
    """Per tile, channel means after scaling to 0–1 and standardising with fixed constants."""
    s = tile_statistics(_tiles(spark, base))
    return s.select(
        "slide_id", "bx", "by",
        *[((F.col(f"mean_{c}") / 255.0 - m) / sd).alias(f"n_{c}") for c, m, sd in zip("rgb", NORM_MEAN, NORM_STD)],
    )


RESIZE_SCHEMA = T.StructType([
    T.StructField("slide_id", T.StringType()), T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType()),
    T.StructField("r", T.IntegerType()), T.StructField("g", T.IntegerType()), T.StructField("b", T.IntegerType()),
])


def resize_raster(spark: SparkSession, base: str) -> DataFrame:
    """Each raster halved by averaging 2×2 blocks (rounded half up); an odd last row or column is dropped."""

    def fn(r, rgb):
        h2, w2 = rgb.shape[0] // 2, rgb.shape[1] // 2
        if h2 == 0 or w2 == 0:
            return pd.DataFrame(columns=RESIZE_SCHEMA.names)
        px = rgb[: 2 * h2, : 2 * w2].astype(np.int64)
        s = px[0::2, 0::2] + px[1::2, 0::2] + px[0::2, 1::2] + px[1::2, 1::2]
        avg = (s + 2) // 4
        ys, xs = np.mgrid[0:h2, 0:w2]
        return pd.DataFrame({
            "slide_id": r.slide_id,
            "x": (xs + rs.TILE // 2 * r.bx).ravel().astype("int32"),
            "y": (ys + rs.TILE // 2 * r.by).ravel().astype("int32"),
            "r": avg[..., 0].ravel().astype("int32"), "g": avg[..., 1].ravel().astype("int32"),
            "b": avg[..., 2].ravel().astype("int32"),
        })

    return _per_tile(_tiles(spark, base), fn, RESIZE_SCHEMA)


CROP_SCHEMA = T.StructType([
    T.StructField("slide_id", T.StringType()), T.StructField("cx", T.IntegerType()), T.StructField("cy", T.IntegerType()),
    T.StructField("sum_r", T.LongType()), T.StructField("sum_g", T.LongType()), T.StructField("sum_b", T.LongType()),
    T.StructField("n_in", T.LongType()),
])


def read_regions(spark: SparkSession, base: str) -> DataFrame:
    """Fixed 48×48 crops across tile seams: per crop the channel sums and the pixels
    outside the raster (read as black). Each tile adds its part to every crop it
    overlaps; crops are then summed."""

    def fn(r, rgb):
        x0, y0 = rs.TILE * int(r.bx), rs.TILE * int(r.by)
        h, w = rgb.shape[:2]
        rows = []
        for cy in range((y0 // CROP) * CROP, y0 + h, CROP):
            for cx in range((x0 // CROP) * CROP, x0 + w, CROP):
                ys = slice(max(cy, y0) - y0, min(cy + CROP, y0 + h) - y0)
                xs = slice(max(cx, x0) - x0, min(cx + CROP, x0 + w) - x0)
                part = rgb[ys, xs].reshape(-1, 3).astype(np.int64)
                if len(part):
                    sums = part.sum(axis=0)
                    rows.append((r.slide_id, cx, cy, int(sums[0]), int(sums[1]), int(sums[2]), len(part)))
        return pd.DataFrame(rows, columns=CROP_SCHEMA.names)

    parts = _per_tile(_tiles(spark, base), fn, CROP_SCHEMA)
    crops = parts.groupBy("slide_id", "cx", "cy").agg(
        F.sum("sum_r").alias("sum_r"), F.sum("sum_g").alias("sum_g"), F.sum("sum_b").alias("sum_b"),
        F.sum("n_in").alias("n_in"),
    )
    return crops.select(
        "slide_id", "cx", "cy", "sum_r", "sum_g", "sum_b", (CROP * CROP - F.col("n_in")).cast("int").alias("n_outside")
    )


RING_SCHEMA = T.StructType([
    T.StructField("slide_id", T.StringType()), T.StructField("label", T.LongType()),
    T.StructField("ring", T.IntegerType()), T.StructField("is_hole", T.BooleanType()),
    T.StructField("points", T.ArrayType(T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType())]))),
])


def trace_region_outlines(spark: SparkSession, base: str) -> DataFrame:
    """Outline and hole rings of every connected tissue region of the stored rasters' closed masks."""
    rings = region_rings(_tiles(spark, base))
    return rings.select("slide_id", "region_id", "ring_id", "is_hole", F.size("points").cast("int").alias("n_points"), "points")


def region_rings(tiles: DataFrame) -> DataFrame:
    """Outline and hole rings of every connected tissue region of the closed mask,
    through border-pixel centres at the raster level; an island inside a hole is a
    region of its own. Regions are numbered by topmost, then leftmost, pixel; ring 0
    is the outline and holes follow in the order of their first pixel.

    Holes are the 4-connected background regions that do not touch the raster edge;
    each is traced around from the region pixel just above its first pixel. Tracing
    one region needs only its boundary pixels, grouped per region. Tiles may carry the
    segmentation parameters of their slide.
    """
    sizes = _raster_sizes(tiles)
    fg = rs.component_pieces(tiles, with_pixels=True, with_boundary=True).checkpoint()
    fg_labels = rs.stitched_labels(fg)
    bg = rs.component_pieces(tiles, background=True).checkpoint()
    bg_labels = rs.stitched_labels(bg, rs.FOUR)
    regions = fg.filter(F.col("kind") == "piece").join(fg_labels, ["slide_id", "comp"])
    regions = regions.groupBy("slide_id", "label").agg(F.min(F.struct("first_y", "first_x")).alias("_first"))
    order = Window.partitionBy("slide_id").orderBy(F.col("_first.first_y"), F.col("_first.first_x"))
    numbered = regions.withColumn("region_id", (F.row_number().over(order) - 1).cast("int"))
    pixel_region = fg.filter(F.col("kind") == "pixel").join(fg_labels, ["slide_id", "comp"]).select(
        "slide_id", "x", "y", "label"
    )
    holes = bg.filter(F.col("kind") == "piece").join(bg_labels, ["slide_id", "comp"]).join(
        sizes, "slide_id"
    ).groupBy("slide_id", "label").agg(
        F.bool_or((F.col("min_x") == 0) | (F.col("min_y") == 0) | (F.col("max_x") == F.col("width") - 1)
                  | (F.col("max_y") == F.col("height") - 1)).alias("_outside"),
        F.min(F.struct("first_y", "first_x")).alias("_first"),
    ).filter(~F.col("_outside"))
    starts = holes.select(
        "slide_id", F.col("_first.first_x").alias("hx"), F.col("_first.first_y").alias("hy"),
        F.col("_first.first_x").alias("x"), (F.col("_first.first_y") - 1).alias("y"),
    ).join(pixel_region, ["slide_id", "x", "y"]).groupBy("slide_id", "label").agg(
        F.sort_array(F.collect_list(F.struct("hy", "hx"))).alias("holes")
    )
    boundary = fg.filter(F.col("kind") == "boundary").join(fg_labels, ["slide_id", "comp"])
    grouped = boundary.groupBy("slide_id", "label").agg(F.collect_list(F.struct("x", "y")).alias("pixels")).join(
        starts, ["slide_id", "label"], "left"
    )

    def trace(frames):
        for pdf in frames:
            rows = []
            for r in pdf.itertuples(index=False):
                pts = {(int(p["x"]), int(p["y"])) for p in r.pixels}
                start = min(pts, key=lambda q: (q[1], q[0]))
                rings = [(False, rs.moore_trace(pts, start, (start[0] - 1, start[1])))]
                holes_list = r.holes if r.holes is not None else []
                for h in holes_list:
                    hx, hy = int(h["hx"]), int(h["hy"])
                    rings.append((True, rs.moore_trace(pts, (hx, hy - 1), (hx, hy))))
                for i, (is_hole, ring) in enumerate(rings):
                    rows.append((r.slide_id, int(r.label), i, is_hole, [{"x": x, "y": y} for x, y in ring]))
            if rows:
                yield pd.DataFrame(rows, columns=RING_SCHEMA.names)

    rings = grouped.mapInPandas(trace, RING_SCHEMA)
    return rings.join(numbered.select("slide_id", "label", "region_id"), ["slide_id", "label"]).select(
        "slide_id", "region_id", F.col("ring").alias("ring_id"), "is_hole", "points"
    )
