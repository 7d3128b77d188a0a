"""Slide file listings and pyramid geometry.

The listing table has one row per file seen under the slide roots, with the
pyramid level sizes of slide files. A live deployment produces the same rows
with ``spark.read.format("binaryFile")`` (path and length only) plus a
header reader; here the listing arrives as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.paths import extension, folder, is_slide_file, stem


def list_files(spark, roots: list[str]) -> DataFrame:
    """A live listing of every file under the given roots, in the layout of the
    listing table (``path, length, modified_at, listed_at``; no level sizes).

    Uses the binary-file source with recursive lookup and selects no content, so
    file bytes are never read.
    """
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(roots))
    return df.select(
        F.regexp_replace("path", "^file:", "").alias("path"),
        F.col("length").cast("long").alias("length"),
        F.col("modificationTime").alias("modified_at"),
        F.current_timestamp().alias("listed_at"),
    )


def scan_slide_files(listing: DataFrame) -> DataFrame:
    """Slide files among all listed files: ``path, folder, slide_id, extension, length``."""
    return listing.filter(is_slide_file("path")).select(
        "path",
        folder("path").alias("folder"),
        stem("path").alias("slide_id"),
        extension("path").alias("extension"),
        F.col("length").cast("long").alias("length"),
    )


def slide_levels(listing: DataFrame) -> DataFrame:
    """One row per pyramid level: size, per-axis downsample against level 0 and pixel count."""
    lv = listing.filter(F.col("level_dims").isNotNull()).select(
        "path",
        F.col("level_dims")[0].alias("_l0"),
        F.posexplode("level_dims").alias("level", "dims"),
    )
    return lv.select(
        "path",
        F.col("level").cast("int"),
        F.col("dims.width").cast("long").alias("width"),
        F.col("dims.height").cast("long").alias("height"),
        (F.col("_l0.width").cast("double") / F.col("dims.width")).alias("ds_x"),
        (F.col("_l0.height").cast("double") / F.col("dims.height")).alias("ds_y"),
        (F.col("dims.width").cast("long") * F.col("dims.height").cast("long")).alias("n_pixels"),
    )


def best_level(levels: DataFrame, target: float = 64.0, pixel_limit: int = 100_000_000) -> DataFrame:
    """Per path, the coarsest level whose mean downsample is at most ``target`` (else 0),
    with its size and whether it is too large to segment.

    An aggregation per path (``max_by``), so it is an as-of lookup without a join.
    """
    ds = (F.col("ds_x") + F.col("ds_y")) / 2.0
    lv = levels.withColumn("downsample", ds)
    fits = F.when(F.col("downsample") <= target, F.col("level")).otherwise(F.lit(0))
    pick = lv.groupBy("path").agg(
        F.max(fits).alias("_lvl"),
        F.collect_list(F.struct("level", "downsample", "width", "height")).alias("_all"),
    )
    chosen = pick.select(
        "path",
        F.filter("_all", lambda e: e["level"] == F.col("_lvl"))[0].alias("_c"),
    )
    return chosen.select(
        "path",
        F.col("_c.level").cast("int").alias("level"),
        F.col("_c.downsample").alias("downsample"),
        F.col("_c.width").alias("width"),
        F.col("_c.height").alias("height"),
        (F.col("_c.width") * F.col("_c.height") > pixel_limit).alias("too_large"),
    )


def slide_file_per_slide(listing: DataFrame, require_levels: bool = True) -> DataFrame:
    """For each slide id, the smallest listed slide-file path (with level sizes when required).

    Returns ``slide_id, path, level_dims``.
    """
    files = listing.filter(is_slide_file("path"))
    if require_levels:
        files = files.filter(F.col("level_dims").isNotNull())
    best = files.groupBy(stem("path").alias("slide_id")).agg(
        F.min_by(F.struct("path", "level_dims"), F.col("path")).alias("_f")
    )
    return best.select("slide_id", F.col("_f.path").alias("path"), F.col("_f.level_dims").alias("level_dims"))
