"""Jobs over stored tissue regions: ring statistics, region and hole filters,
rescaling, region selection, coarse tissue masks and patch grids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import geometry as geo
from tessera.operators import tiling
from tessera.operators.cohort import parse_id_list
from tessera.operators.pixels import slices
from tessera.session import job_folder, store_step
from tessera.sources import files
from tessera.sources.stores import completed_slides, read_slides, write_slides
from tessera.sources.tables import read_table

REFERENCE_PATCH_AREA = 512 * 512
# Area thresholds in reference patches (tissue a_t, holes a_h) and the hole cap.
TISSUE_AREA = 100
HOLE_AREA = 16
MAX_HOLES = 8
DEFAULT_PRESET = "default_fp"


def _rings(spark, base):
    return geo.unique_rings(read_table(spark, base, "tissue_contours"))


def contour_stats(spark: SparkSession, base: str) -> DataFrame:
    """Area, box and centroid of every stored ring."""
    stats = geo.ring_stats(_rings(spark, base))
    return stats.select(
        "slide_id", "region_id", "ring_id", "is_hole", "n_points", "area", "min_x", "min_y", "w", "h", "cx", "cy"
    )


_SHOELACE_SQL = r"""
rings AS (SELECT DISTINCT ON (slide_id, region_id, ring_id) * FROM tissue_contours),
a AS (
  SELECT slide_id, region_id, ring_id, any_value(is_hole) AS is_hole, any_value(len(points)) AS n_points,
         abs(sum(points[i].x::DOUBLE * points[i % len(points) + 1].y - points[i % len(points) + 1].x::DOUBLE * points[i].y)) / 2 AS area
  FROM rings, range(1, len(points) + 1) t(i)
  GROUP BY 1, 2, 3
)"""

CONTOUR_STATS_SQL = r"""
WITH rings AS (SELECT DISTINCT ON (slide_id, region_id, ring_id) * FROM tissue_contours),
e AS (
  SELECT slide_id, region_id, ring_id, is_hole, len(points) AS n_points,
         points[i].x::DOUBLE AS x1, points[i].y::DOUBLE AS y1,
         points[i % len(points) + 1].x::DOUBLE AS x2, points[i % len(points) + 1].y::DOUBLE AS y2
  FROM rings, range(1, len(points) + 1) t(i)
), s AS (
  SELECT slide_id, region_id, ring_id, any_value(is_hole) AS is_hole, any_value(n_points)::INTEGER AS n_points,
         sum(x1 * y2 - x2 * y1) AS a2, sum((x1 + x2) * (x1 * y2 - x2 * y1)) AS mx, sum((y1 + y2) * (x1 * y2 - x2 * y1)) AS my,
         min(x1)::INTEGER AS min_x, min(y1)::INTEGER AS min_y, (max(x1) - min(x1) + 1)::INTEGER AS w,
         (max(y1) - min(y1) + 1)::INTEGER AS h
  FROM e GROUP BY 1, 2, 3
)
SELECT slide_id, region_id, ring_id, is_hole, n_points, abs(a2) / 2 AS area, min_x, min_y, w, h,
       CASE WHEN a2 <> 0 THEN trunc(mx / (3 * a2))::BIGINT END AS cx,
       CASE WHEN a2 <> 0 THEN trunc(my / (3 * a2))::BIGINT END AS cy
FROM s
"""


def kept_regions(rings: DataFrame, tissue_area: float = TISSUE_AREA, downsample: float = 1.0) -> DataFrame:
    """Regions whose outline area net of all holes exceeds a_t reference patches
    (a_t × trunc(512² / downsample²)), numbered per slide in region order."""
    areas = rings.withColumn("_area", geo.ring_area(F.col("points")))
    per_region = areas.groupBy("slide_id", "region_id").agg(
        F.max(F.when(F.col("ring_id") == 0, F.col("_area"))).alias("outline_area"),
        F.coalesce(F.sum(F.when(F.col("ring_id") != 0, F.col("_area"))), F.lit(0.0)).alias("holes_area"),
    )
    threshold = tissue_area * int(REFERENCE_PATCH_AREA / (downsample * downsample))
    net = F.col("outline_area") - F.col("holes_area")
    kept = per_region.filter(F.col("outline_area").isNotNull()).withColumn("net_area", net)
    kept = kept.filter((F.col("net_area") > 0) & (F.col("net_area") > threshold))
    order = Window.partitionBy("slide_id").orderBy("region_id")
    return kept.withColumn("kept_index", (F.row_number().over(order) - 1).cast("int"))


def filter_regions(spark: SparkSession, base: str) -> DataFrame:
    """Stored regions whose net tissue area exceeds 100 reference patches."""
    kept = kept_regions(_rings(spark, base))
    return kept.select("slide_id", "region_id", "outline_area", "holes_area", "net_area", "kept_index")


FILTER_REGIONS_SQL = r"""
WITH """ + _SHOELACE_SQL + r""",
r AS (
  SELECT slide_id, region_id, max(area) FILTER (WHERE ring_id = 0) AS outline_area,
         coalesce(sum(area) FILTER (WHERE ring_id <> 0), 0) AS holes_area
  FROM a GROUP BY 1, 2
), k AS (
  SELECT *, outline_area - holes_area AS net_area FROM r
  WHERE outline_area IS NOT NULL AND outline_area - holes_area > 0 AND outline_area - holes_area > 26214400
)
SELECT slide_id, region_id, outline_area, holes_area, net_area,
       (row_number() OVER (PARTITION BY slide_id ORDER BY region_id) - 1)::INTEGER AS kept_index
FROM k
"""


def filter_holes(spark: SparkSession, base: str) -> DataFrame:
    """Per kept region, its eight largest holes that exceed 16 reference patches."""
    rings = _rings(spark, base)
    kept = kept_regions(rings).select("slide_id", "region_id")
    holes = rings.filter(F.col("ring_id") != 0).join(kept, ["slide_id", "region_id"], "left_semi")
    holes = holes.withColumn("area", geo.ring_area(F.col("points")))
    order = Window.partitionBy("slide_id", "region_id").orderBy(F.col("area").desc(), "ring_id")
    ranked = holes.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= MAX_HOLES)
    kept_holes = ranked.filter(F.col("area") > HOLE_AREA * REFERENCE_PATCH_AREA)
    return kept_holes.select("slide_id", "region_id", "ring_id", "area", F.col("rank").cast("int"))


FILTER_HOLES_SQL = r"""
WITH """ + _SHOELACE_SQL + r""",
r AS (
  SELECT slide_id, region_id, max(area) FILTER (WHERE ring_id = 0) AS o,
         coalesce(sum(area) FILTER (WHERE ring_id <> 0), 0) AS hsum
  FROM a GROUP BY 1, 2
), k AS (SELECT slide_id, region_id FROM r WHERE o IS NOT NULL AND o - hsum > 0 AND o - hsum > 26214400),
h AS (
  SELECT a.slide_id, a.region_id, a.ring_id, a.area,
         row_number() OVER (PARTITION BY a.slide_id, a.region_id ORDER BY a.area DESC, a.ring_id) AS rank
  FROM a JOIN k USING (slide_id, region_id) WHERE a.ring_id <> 0
)
SELECT slide_id, region_id, ring_id, area, rank::INTEGER AS rank FROM h WHERE rank <= 8 AND area > 4194304
"""


def scale_contours(spark: SparkSession, base: str) -> DataFrame:
    """Rings rescaled from level 0 to each slide's level 2, vertices truncated."""
    per_slide = files.slide_file_per_slide(read_table(spark, base, "slide_files", ["path", "level_dims"]))
    factors = per_slide.filter(F.size("level_dims") > 2).select(
        "slide_id",
        (F.col("level_dims")[2]["width"].cast("double") / F.col("level_dims")[0]["width"]).alias("_fx"),
        (F.col("level_dims")[2]["height"].cast("double") / F.col("level_dims")[0]["height"]).alias("_fy"),
    )
    rings = _rings(spark, base).join(factors, "slide_id")
    scaled = F.transform(
        "points",
        lambda p: F.struct(
            (p["x"] * F.col("_fx")).cast("long").alias("x"), (p["y"] * F.col("_fy")).cast("long").alias("y")
        ),
    )
    rows = rings.withColumn("_s", scaled)
    xs = F.transform("_s", lambda p: p["x"])
    ys = F.transform("_s", lambda p: p["y"])
    return rows.select(
        "slide_id", "region_id", "ring_id", F.size("points").cast("int").alias("n_points"),
        F.array_min(xs).cast("int").alias("min_x"), F.array_min(ys).cast("int").alias("min_y"),
        F.array_max(xs).cast("int").alias("max_x"), F.array_max(ys).cast("int").alias("max_y"),
    )


SCALE_CONTOURS_SQL = r"""
WITH f AS (
  SELECT regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) AS slide_id,
         arg_min(level_dims, path) AS dims
  FROM slide_files
  WHERE level_dims IS NOT NULL
    AND lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1)) IN ('svs', 'ndpi', 'tif', 'mrxs')
  GROUP BY 1
), rings AS (SELECT DISTINCT ON (slide_id, region_id, ring_id) * FROM tissue_contours),
s AS (
  SELECT r.slide_id, r.region_id, r.ring_id, len(r.points)::INTEGER AS n_points,
         [trunc(p.x * (f.dims[3].width::DOUBLE / f.dims[1].width))::BIGINT FOR p IN r.points] AS xs,
         [trunc(p.y * (f.dims[3].height::DOUBLE / f.dims[1].height))::BIGINT FOR p IN r.points] AS ys
  FROM rings r JOIN f USING (slide_id) WHERE len(f.dims) > 2
)
SELECT slide_id, region_id, ring_id, n_points, list_min(xs)::INTEGER AS min_x, list_min(ys)::INTEGER AS min_y,
       list_max(xs)::INTEGER AS max_x, list_max(ys)::INTEGER AS max_y
FROM s
"""


def select_regions(spark: SparkSession, base: str) -> DataFrame:
    """Kept regions after each slide's keep and exclude lists (numbers among kept regions)."""
    kept = kept_regions(_rings(spark, base))
    plist = read_table(spark, base, "process_list", ["slide_id", "keep_ids", "exclude_ids"])
    preset = read_table(spark, base, "presets").filter(F.col("preset") == DEFAULT_PRESET).select(
        F.col("keep_ids").alias("_pk"), F.col("exclude_ids").alias("_pe")
    )
    lists = kept.join(plist, "slide_id", "left").crossJoin(F.broadcast(preset.limit(1)))
    keep = parse_id_list(F.coalesce(F.col("keep_ids"), F.col("_pk")))
    exclude = parse_id_list(F.coalesce(F.col("exclude_ids"), F.col("_pe")))
    chosen = (F.size(keep) == 0) | F.array_contains(keep, F.col("kept_index"))
    dropped = F.array_contains(exclude, F.col("kept_index"))
    return lists.filter(chosen & ~dropped).select("slide_id", "region_id", "kept_index")


def _id_list_sql(col: str) -> str:
    return (f"CASE WHEN trim({col}) IS NULL OR trim({col}) = '' OR lower(trim({col})) = 'none' THEN []::INTEGER[] "
            f"ELSE list_transform(string_split(trim({col}), ','), lambda v: trim(v)::INTEGER) END")


SELECT_REGIONS_SQL = r"""
WITH """ + _SHOELACE_SQL + r""",
r AS (
  SELECT slide_id, region_id, max(area) FILTER (WHERE ring_id = 0) AS o,
         coalesce(sum(area) FILTER (WHERE ring_id <> 0), 0) AS hsum
  FROM a GROUP BY 1, 2
), k AS (
  SELECT slide_id, region_id, (row_number() OVER (PARTITION BY slide_id ORDER BY region_id) - 1)::INTEGER AS kept_index
  FROM r WHERE o IS NOT NULL AND o - hsum > 0 AND o - hsum > 26214400
), pr AS (SELECT keep_ids AS pk, exclude_ids AS pe FROM presets WHERE preset = 'default_fp'),
l AS (
  SELECT k.slide_id, k.region_id, k.kept_index,
         coalesce(pl.keep_ids, pr.pk) AS kt, coalesce(pl.exclude_ids, pr.pe) AS et
  FROM k LEFT JOIN process_list pl USING (slide_id) CROSS JOIN pr
), parsed AS (
  SELECT slide_id, region_id, kept_index, """ + _id_list_sql("kt") + r""" AS keep, """ + _id_list_sql("et") + r""" AS excl
  FROM l
)
SELECT slide_id, region_id, kept_index FROM parsed
WHERE (len(keep) = 0 OR list_contains(keep, kept_index)) AND NOT list_contains(excl, kept_index)
"""


def tissue_mask(spark: SparkSession, base: str) -> DataFrame:
    """Tissue cells on a 256 px grid: regions painted largest first, holes cleared,
    the last region painted over a cell deciding it."""
    return tissue_cell_counts(_rings(spark, base))


def tissue_cell_counts(rings: DataFrame) -> DataFrame:
    """Per slide with valid regions: the number of 256 px cells whose centre ends up as tissue."""
    counts = tissue_runs(rings).groupBy("slide_id").agg(F.sum(F.col("i1") - F.col("i0") + 1).alias("n_tissue_cells"))
    slides = tiling.outlines(rings).select("slide_id").distinct()
    return slides.join(counts, "slide_id", "left").select(
        "slide_id", F.coalesce("n_tissue_cells", F.lit(0)).cast("long").alias("n_tissue_cells")
    )


def tissue_runs(rings: DataFrame) -> DataFrame:
    """The 256 px cells that end up as tissue, as runs of cells ``i0`` to ``i1`` in the rows ``j`` of a slide.

    Every row of cells is painted by itself from the column ranges of the rings that it runs through.
    """
    valid = tiling.outlines(rings).select("slide_id", "region_id")
    rings = rings.join(valid, ["slide_id", "region_id"], "left_semi")
    areas = rings.filter(F.col("ring_id") == 0).select("slide_id", "region_id", geo.ring_area(F.col("points")).alias("area"))
    kinds = rings.select("slide_id", "region_id", "ring_id", "is_hole")
    keys = ["slide_id", "region_id", "ring_id"]
    lines = tiling.row_crossings(geo.ring_edges(rings, 256, origin=128), keys).join(kinds, keys).join(areas, ["slide_id", "region_id"])

    def cells(intervals: str, strict: bool = False) -> Column:
        """Ranges of cells with their centre in the intervals, or strictly between their ends."""
        def ends(p: Column) -> Column:
            a, b = (p["a"] - 128) / 256, (p["b"] - 128) / 256
            first, last = (F.floor(a) + 1, F.ceil(b) - 1) if strict else (F.ceil(a), F.floor(b))
            return F.struct(first.alias("lo"), last.alias("hi"))

        return F.filter(F.transform(intervals, ends), lambda r: r["lo"] <= r["hi"])

    # Painting goes from the largest outline to the smallest, and from the outline of a region to its holes.
    layer = F.struct(
        (-F.col("area")).alias("order"), "region_id", "ring_id", "is_hole",
        F.when(F.col("ring_id") == 0, F.concat(cells("inner"), cells("touched"))).otherwise(F.array()).alias("filled"),
        F.when(F.col("is_hole"), cells("inner", strict=True)).otherwise(F.array()).alias("cleared"),
        F.when(F.col("is_hole"), cells("touched")).otherwise(F.array()).alias("edge"),
    )
    rows = lines.groupBy("slide_id", ((F.col("row") - 128) / 256).cast("long").alias("j")).agg(F.array_sort(F.collect_list(layer)).alias("layers"))

    def paint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [(r["slide_id"], r["j"], i0, i1) for r in part.to_pylist() for i0, i1 in painted_runs(r["layers"])]
            columns = zip(*found) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), *[pa.int64()] * 3))], ["slide_id", "j", "i0", "i1"])

    return rows.mapInArrow(paint, "slide_id string, j long, i0 long, i1 long")


def painted_runs(layers: list[dict]) -> list[tuple[int, int]]:
    """Runs of set cells after the layers of a row are painted in order: each sets the cells of ``filled``, then clears those of
    ``cleared`` that aren't in ``edge``."""
    ranges = [r for layer in layers for r in layer["filled"] + layer["cleared"]]
    if not ranges:
        return []
    start, end = min(r["lo"] for r in ranges), max(r["hi"] for r in ranges) + 1
    row = np.zeros(end - start + 2, dtype=bool)  # with an unset cell on both sides

    def put(cells: np.ndarray, ranges: list[dict], value: bool) -> None:
        for r in ranges:
            cells[max(r["lo"] - start + 1, 1) : max(min(r["hi"], end - 1) - start + 2, 1)] = value

    for layer in layers:
        put(row, layer["filled"], True)
        if layer["cleared"]:
            hole = np.zeros_like(row)
            put(hole, layer["cleared"], True)
            put(hole, layer["edge"], False)
            row[hole] = False
    changes = np.flatnonzero(row[1:] != row[:-1]) + start
    return list(zip(changes[::2].tolist(), (changes[1::2] - 1).tolist()))


def _outlines(spark, base):
    return tiling.outlines(_rings(spark, base))


def patch_grid(spark: SparkSession, base: str) -> DataFrame:
    """Padded 256 px candidate grid anchored at each region's box corner."""
    return tiling.padded_grid(_outlines(spark, base))


_GRID_SQL = r"""
rings AS (SELECT DISTINCT ON (slide_id, region_id, ring_id) * FROM tissue_contours),
o AS (
  SELECT slide_id, region_id, list_min([p.x FOR p IN points])::BIGINT AS min_x, list_min([p.y FOR p IN points])::BIGINT AS min_y,
         (list_max([p.x FOR p IN points]) - list_min([p.x FOR p IN points]) + 1)::BIGINT AS w,
         (list_max([p.y FOR p IN points]) - list_min([p.y FOR p IN points]) + 1)::BIGINT AS h
  FROM rings WHERE ring_id = 0 AND len(list_distinct(points)) >= 3
)"""

PATCH_GRID_SQL = "WITH " + _GRID_SQL + r"""
SELECT slide_id, region_id, x, y FROM o, range(min_x, min_x + w, 256) tx(x), range(min_y, min_y + h, 256) ty(y)
"""


def patch_grid_roi(spark: SparkSession, base: str) -> DataFrame:
    """Candidate grid clipped to each slide's region of interest; the grid restarts at the clipped corner."""
    roi = read_table(spark, base, "process_list", ["slide_id", "x1", "x2", "y1", "y2"]).filter(
        F.col("x1").isNotNull() & F.col("x2").isNotNull() & F.col("y1").isNotNull() & F.col("y2").isNotNull()
    )
    boxes = _outlines(spark, base).join(roi, "slide_id")
    out = tiling.grid(
        boxes,
        F.greatest(F.col("x1"), F.col("min_x")),
        F.greatest(F.col("y1"), F.col("min_y")),
        F.least(F.col("x2"), F.col("min_x") + F.col("w")),
        F.least(F.col("y2"), F.col("min_y") + F.col("h")),
        tiling.PATCH,
    )
    return out.select("slide_id", "region_id", "x", "y")


PATCH_GRID_ROI_SQL = "WITH " + _GRID_SQL + r""",
b AS (
  SELECT o.slide_id, o.region_id, greatest(p.x1, min_x) AS sx, greatest(p.y1, min_y) AS sy,
         least(p.x2, min_x + w) AS ex, least(p.y2, min_y + h) AS ey
  FROM o JOIN process_list p USING (slide_id)
  WHERE p.x1 IS NOT NULL AND p.x2 IS NOT NULL AND p.y1 IS NOT NULL AND p.y2 IS NOT NULL
)
SELECT slide_id, region_id, x, y FROM b, range(sx, ex, 256) tx(x), range(sy, ey, 256) ty(y)
WHERE sx < ex AND sy < ey
"""


def patch_grid_unpadded(spark: SparkSession, base: str) -> DataFrame:
    """Candidate grid without padding: stops where a full patch would pass the slide edge."""
    per_slide = files.slide_file_per_slide(read_table(spark, base, "slide_files", ["path", "level_dims"]))
    sizes = per_slide.select(
        "slide_id", F.col("level_dims")[0]["width"].alias("_W"), F.col("level_dims")[0]["height"].alias("_H")
    )
    boxes = _outlines(spark, base).join(sizes, "slide_id")
    p = tiling.PATCH
    out = tiling.grid(
        boxes,
        F.col("min_x"),
        F.col("min_y"),
        F.least(F.col("min_x") + F.col("w"), F.col("_W") - p + 1),
        F.least(F.col("min_y") + F.col("h"), F.col("_H") - p + 1),
        p,
    )
    return out.select("slide_id", "region_id", "x", "y")


PATCH_GRID_UNPADDED_SQL = "WITH " + _GRID_SQL + r""",
f AS (
  SELECT regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) AS slide_id,
         arg_min(level_dims, path) AS dims
  FROM slide_files
  WHERE level_dims IS NOT NULL
    AND lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1)) IN ('svs', 'ndpi', 'tif', 'mrxs')
  GROUP BY 1
), b AS (
  SELECT o.*, least(min_x + w, dims[1].width - 256 + 1) AS ex, least(min_y + h, dims[1].height - 256 + 1) AS ey
  FROM o JOIN f USING (slide_id)
)
SELECT slide_id, region_id, x, y FROM b, range(min_x, ex, 256) tx(x), range(min_y, ey, 256) ty(y)
WHERE min_x < ex AND min_y < ey
"""


def patches_in_tissue(spark: SparkSession, base: str) -> DataFrame:
    """For every candidate corner, the basic, center, four_pt and four_pt_hard tests."""
    rings = _rings(spark, base)
    return tiling.in_tissue_flags(rings)


def exclude_holes(spark: SparkSession, base: str) -> DataFrame:
    """Tissue patches (four_pt) removed because their centre is strictly inside a hole of their region."""
    rings = _rings(spark, base)
    four = {k: v for k, v in tiling.four_point_offsets().items() if k != "c"}
    passed = tiling.kept_by_intervals(rings, tiling.PATCH, four, False)
    return tiling.centres_in_holes(passed, rings)


def overlap_grid(spark: SparkSession, base: str) -> DataFrame:
    """Half-overlapping 256 px patches wholly in tissue (four_pt_hard) and not centred in holes."""
    rings = _rings(spark, base)
    return tiling.keep_patches(rings, "four_pt_hard", shift=0.5, step=128)


def patch_from_stored_contours(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Patching job reusing stored regions: tile every region of the slides marked
    for processing, keep four_pt patches out of holes, write coordinates per slide,
    record a status per slide. A second call with the same ``run`` skips the slides
    that are written and adds to the status of the others."""
    out = job_folder(spark, "coordinates", run)
    coords, status = patch_slides_from_contours(spark, base, out)
    status.write.mode("append").parquet(f"{out}_status")
    return coords


def patch_slides_from_contours(spark: SparkSession, base: str, out: str):
    """Tile the selected slides into ``out``; slides already written there (or logged
    as finished without patches) are skipped, so a rerun after a stop resumes."""
    plist = read_table(spark, base, "process_list", ["slide_id", "process"]).filter(F.col("process") == 1)
    done = completed_slides(spark, out).unionByName(completed_slides(spark, f"{out}_done")).distinct()
    todo = store_step(plist.select("slide_id").join(done, "slide_id", "left_anti"), "pending_slides")
    rings = _rings(spark, base).join(todo, "slide_id", "left_semi")
    kept = tiling.keep_patches(rings, "four_pt").select(
        "slide_id", "region_id", "x", "y", F.lit(0).alias("patch_level"), F.lit(tiling.PATCH).alias("patch_size")
    )
    write_slides(kept, out)
    coords = read_slides(spark, out)
    with_regions = tiling.outlines(rings).select("slide_id").distinct().withColumn("_r", F.lit(True))
    status = todo.join(with_regions, "slide_id", "left").select(
        "slide_id", F.lit(0).alias("process"),
        F.when(F.col("_r"), F.lit("processed")).otherwise(F.lit("failed_seg")).alias("status"),
    ).checkpoint()
    status.select("slide_id").write.mode("append").parquet(f"{out}_done")
    return coords.select("slide_id", "region_id", "x", "y", "patch_level", "patch_size"), status


def store_contours(spark: SparkSession, base: str) -> DataFrame:
    """Save regions with their holes partitioned by slide and read them back."""
    out = job_folder(spark, "contours")
    rings = _rings(spark, base)
    write_slides(rings, out)
    back = read_slides(spark, out)
    return back.select("slide_id", "region_id", "ring_id", "is_hole", F.size("points").cast("int").alias("n_points"))


STORE_CONTOURS_SQL = r"""
SELECT DISTINCT slide_id, region_id, ring_id, is_hole, len(points)::INTEGER AS n_points FROM tissue_contours
"""
