"""From the pixels of slide overviews to the regions and patches worth keeping.

Rings come from the tissue mask at the raster level. A region is kept for its area without holes, a hole for its rank and
area, both measured in reference patches of 512 × 512 level-0 pixels; the kept rings are then scaled to level 0 and tiled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import geometry as geo
from tessera.operators import tiling

REFERENCE_PATCH = 512


def chosen_rings(rings: DataFrame, params: DataFrame) -> DataFrame:
    """The outlines of the regions that pass their slide's limits, with the holes that stay holes.

    ``rings``: ``slide_id``, ``region_id``, ``ring_id`` (0 is the outline), ``is_hole`` and ``points`` in raster pixels. ``params``: one row
    per slide with ``a_t``, ``a_h``, ``max_n_holes``, ``keep_ids``, ``exclude_ids`` and the downsamples ``ds_x`` and ``ds_y``. A region
    counts with its area less all of its holes; ``keep_ids`` and ``exclude_ids`` number the regions that are large enough. Of the
    largest ``max_n_holes`` holes, those that are large enough stay. Adds ``area``.
    """
    unit = F.floor(REFERENCE_PATCH**2 / (F.col("ds_x") * F.col("ds_y")))
    sized = rings.withColumn("area", geo.ring_area(F.col("points"))).join(params, "slide_id").withColumn("unit", unit)
    net = F.sum(F.when(F.col("is_hole"), -F.col("area")).otherwise(F.col("area")))
    regions = sized.groupBy("slide_id", "region_id", "a_t", "unit", "keep_ids", "exclude_ids").agg(net.alias("net")).filter(
        (F.col("net") > 0) & (F.col("net") > F.col("a_t") * F.col("unit"))
    )
    number = F.row_number().over(Window.partitionBy("slide_id").orderBy("region_id")) - 1
    regions = regions.withColumn("number", number).filter(
        ((F.size("keep_ids") == 0) | F.array_contains("keep_ids", F.col("number"))) & ~F.array_contains("exclude_ids", F.col("number"))
    ).select("slide_id", "region_id")
    # An outline is the only ring of its kind, so its rank is 1.
    by_area = Window.partitionBy("slide_id", "region_id", "is_hole").orderBy(F.col("area").desc(), "ring_id")
    large = (F.col("rank") <= F.col("max_n_holes")) & (F.col("area") > F.col("a_h") * F.col("unit"))
    return sized.join(regions, ["slide_id", "region_id"]).withColumn("rank", F.row_number().over(by_area)).filter(
        ~F.col("is_hole") | large
    ).select("slide_id", "region_id", "ring_id", "is_hole", "points", "area")


def tile_rings(rings: DataFrame, params: DataFrame) -> DataFrame:
    """Patches of the regions in ``rings`` (raster pixels) at level 0: ``slide_id``, ``region_id``, ``x``, ``y``.

    ``params``: one row per slide with ``ds_x``, ``ds_y``, the level-0 ``width`` and ``height``, ``use_padding`` and ``contour_fn``, the test
    that a patch must pass. Patches centred in a hole are left out; without padding, so are those that end outside the slide.
    """
    def scaled(p: Column) -> Column:
        return F.struct((p["x"] * F.col("ds_x")).cast("int").alias("x"), (p["y"] * F.col("ds_y")).cast("int").alias("y"))

    level0 = rings.join(params.select("slide_id", "ds_x", "ds_y", "contour_fn"), "slide_id").withColumn("points", F.transform("points", scaled))
    # There are four tests, each with its own plan; only those in use are run.
    tests = [r[0] for r in params.select("contour_fn").distinct().collect()]
    parts = [tiling.keep_patches(level0.filter(F.col("contour_fn") == test), test) for test in tests]
    if not parts:
        return level0.select("slide_id", "region_id", F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    ends = params.select("slide_id", "use_padding", "width", "height")
    inside = (F.col("x") + tiling.PATCH <= F.col("width")) & (F.col("y") + tiling.PATCH <= F.col("height"))
    return reduce(DataFrame.unionByName, parts).join(ends, "slide_id").filter(F.col("use_padding") | inside).select(
        "slide_id", "region_id", "x", "y"
    )
