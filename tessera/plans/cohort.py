"""Cohort jobs: listings, manifests, parameters, paths, labels and reports.

Labels are trimmed and lower-cased; ``subtype_a``, ``subtype_b`` and
``subtype_c`` are the valid names. When a slide is listed several times in
the cohort, its last valid row in table order wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.labels import (
    BINARY_CLASSES,
    IGNORED_LABELS,
    SUBTYPE_CLASSES,
    class_of,
    clean_label,
    majority_case_labels,
    slide_labels,
)
from tessera.functions.paths import is_slide_file, stem
from tessera.operators import cohort as ops
from tessera.session import job_folder
from tessera.sources import files
from tessera.sources.tables import read_ordered, read_table

# Preset used when a slide has no value of its own.
DEFAULT_PRESET = "default_fp"


def _labelled_slides(spark, base, mapping=SUBTYPE_CLASSES, extra=("case_id",)):
    cohort = read_ordered(spark, base, "cohort", ["case_id", "slide_id", "label", "source"])
    return slide_labels(cohort, mapping, extra)


def scan_slide_files(spark: SparkSession, base: str) -> DataFrame:
    """Slide files among all listed files, with stem, folder, extension and size."""
    return files.scan_slide_files(read_table(spark, base, "slide_files", ["path", "length"]))


SCAN_SLIDE_FILES_SQL = r"""
SELECT path,
       regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
       regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) AS slide_id,
       lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1)) AS extension,
       length
FROM slide_files
WHERE lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1)) IN ('svs', 'ndpi', 'tif', 'mrxs')
"""


def slide_levels(spark: SparkSession, base: str) -> DataFrame:
    """One row per pyramid level of each slide file."""
    return files.slide_levels(read_table(spark, base, "slide_files", ["path", "level_dims"]))


SLIDE_LEVELS_SQL = r"""
SELECT path, (i - 1)::INTEGER AS level,
       level_dims[i].width AS width, level_dims[i].height AS height,
       level_dims[1].width::DOUBLE / level_dims[i].width AS ds_x,
       level_dims[1].height::DOUBLE / level_dims[i].height AS ds_y,
       level_dims[i].width * level_dims[i].height AS n_pixels
FROM slide_files, range(1, len(level_dims) + 1) t(i)
WHERE level_dims IS NOT NULL
"""


def best_level(spark: SparkSession, base: str) -> DataFrame:
    """Coarsest level with mean downsample at most 64 per slide file, flagged when too large."""
    return files.best_level(slide_levels(spark, base), target=64.0)


BEST_LEVEL_SQL = r"""
WITH lv AS (
  SELECT path, (i - 1)::INTEGER AS level, level_dims[i].width AS width, level_dims[i].height AS height,
         (level_dims[1].width::DOUBLE / level_dims[i].width + level_dims[1].height::DOUBLE / level_dims[i].height) / 2 AS downsample
  FROM slide_files, range(1, len(level_dims) + 1) t(i)
  WHERE level_dims IS NOT NULL
), pick AS (
  SELECT path, coalesce(max(level) FILTER (WHERE downsample <= 64), 0) AS level FROM lv GROUP BY path
)
SELECT lv.path, lv.level, lv.downsample, lv.width, lv.height, lv.width * lv.height > 100000000 AS too_large
FROM lv JOIN pick USING (path, level)
"""


def build_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Manifest of labelled slides found on disk; written as a table and read back."""
    labels = _labelled_slides(spark, base, SUBTYPE_CLASSES, extra=())
    names = F.create_map(*[x for k, v in SUBTYPE_CLASSES.items() for x in (F.lit(v), F.lit(k))])
    labels = labels.select("slide_id", F.element_at(names, F.col("label")).alias("label"))
    manifest = ops.build_manifest(read_table(spark, base, "slide_files", ["path"]), labels)
    out = job_folder(spark, "manifest")
    manifest.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


BUILD_MANIFEST_SQL = r"""
WITH f AS (
  SELECT regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) AS slide_id, min(path) AS full_path
  FROM slide_files
  WHERE lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1)) IN ('svs', 'ndpi', 'tif', 'mrxs')
  GROUP BY 1
), c AS (
  SELECT slide_id, lower(trim(label)) AS label, row_number() OVER () AS rn FROM cohort
), l AS (
  SELECT slide_id, arg_max(label, rn) AS label FROM c
  WHERE label IN ('subtype_a', 'subtype_b', 'subtype_c') GROUP BY slide_id
)
SELECT CASE WHEN regexp_extract(full_path, '^(.*)/[^/]*$', 1) IN ('/mnt/wsi/batch_a', '/mnt/wsi/batch_b', '/archive/scans')
            THEN f.slide_id
            ELSE regexp_extract(regexp_extract(full_path, '^(.*)/[^/]*$', 1), '([^/]*)$', 1) END AS case_id,
       f.slide_id, l.label, f.full_path
FROM f JOIN l USING (slide_id)
"""


def _preset(spark, base, name=DEFAULT_PRESET):
    return read_table(spark, base, "presets").filter(F.col("preset") == name)


def resolve_params(spark: SparkSession, base: str) -> DataFrame:
    """Full parameter set per process-list slide: own value, else the default preset's."""
    plist = read_table(spark, base, "process_list", ["slide_id", *ops.SEG_PARAMS, *ops.ID_LIST_PARAMS])
    return ops.resolve_params(plist, _preset(spark, base))


RESOLVE_PARAMS_SQL = r"""
WITH p AS (SELECT * FROM presets WHERE preset = 'default_fp')
SELECT l.slide_id,
       coalesce(l.seg_level, p.seg_level) AS seg_level,
       coalesce(l.sthresh, p.sthresh) AS sthresh,
       coalesce(l.mthresh, p.mthresh) AS mthresh,
       coalesce(l.close, p.close) AS close,
       coalesce(l.use_otsu, p.use_otsu) AS use_otsu,
       coalesce(l.a_t, p.a_t) AS a_t,
       coalesce(l.a_h, p.a_h) AS a_h,
       coalesce(l.max_n_holes, p.max_n_holes) AS max_n_holes,
       coalesce(l.vis_level, p.vis_level) AS vis_level,
       coalesce(l.line_thickness, p.line_thickness) AS line_thickness,
       coalesce(l.white_thresh, p.white_thresh) AS white_thresh,
       coalesce(l.black_thresh, p.black_thresh) AS black_thresh,
       coalesce(l.use_padding, p.use_padding) AS use_padding,
       CASE WHEN coalesce(l.contour_fn, p.contour_fn) = 'four_pt_easy' THEN 'four_pt' ELSE coalesce(l.contour_fn, p.contour_fn) END AS contour_fn,
       CASE WHEN trim(coalesce(l.keep_ids, p.keep_ids)) IS NULL OR trim(coalesce(l.keep_ids, p.keep_ids)) = ''
            OR lower(trim(coalesce(l.keep_ids, p.keep_ids))) = 'none' THEN []::INTEGER[]
       ELSE list_transform(string_split(trim(coalesce(l.keep_ids, p.keep_ids)), ','), lambda v: trim(v)::INTEGER) END AS keep_ids,
       CASE WHEN trim(coalesce(l.exclude_ids, p.exclude_ids)) IS NULL OR trim(coalesce(l.exclude_ids, p.exclude_ids)) = ''
            OR lower(trim(coalesce(l.exclude_ids, p.exclude_ids))) = 'none' THEN []::INTEGER[]
       ELSE list_transform(string_split(trim(coalesce(l.exclude_ids, p.exclude_ids)), ','), lambda v: trim(v)::INTEGER) END AS exclude_ids
FROM process_list l, p
"""


_SLIDE_FILE_SQL = r"""
sfiles AS (
  SELECT regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) AS slide_id, path, level_dims
  FROM slide_files
  WHERE lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1)) IN ('svs', 'ndpi', 'tif', 'mrxs')
)"""


def upgrade_legacy_params(spark: SparkSession, base: str) -> DataFrame:
    """Legacy tissue-area thresholds converted to reference-patch units at the old level."""
    plist = read_table(spark, base, "process_list", ["slide_id", "seg_level", "a"]).filter(F.col("a").isNotNull())
    preset = _preset(spark, base).select(
        F.col("seg_level").alias("_p_level"), "a_h", "max_n_holes", "line_thickness", "contour_fn"
    )
    slide_file = files.slide_file_per_slide(read_table(spark, base, "slide_files", ["path", "level_dims"]))
    rows = plist.crossJoin(F.broadcast(preset.limit(1))).join(slide_file, "slide_id", "left")
    old = F.coalesce(F.col("seg_level"), F.col("_p_level"))
    n_levels = F.size("level_dims")
    idx = F.when(old < 0, n_levels + old).otherwise(old)
    lvl = F.when(F.col("level_dims").isNotNull() & (idx >= 0) & (idx < n_levels), F.col("level_dims")[idx])
    l0 = F.col("level_dims")[0]
    ds_x = l0["width"].cast("double") / lvl["width"]
    ds_y = l0["height"].cast("double") / lvl["height"]
    a_t = F.when(lvl.isNotNull(), F.col("a") * ds_x * ds_y / 262144.0).cast("long")
    return rows.select(
        "slide_id",
        a_t.alias("a_t"),
        F.lit(-1).alias("seg_level"),
        F.lit(-1).alias("vis_level"),
        "a_h",
        "max_n_holes",
        "line_thickness",
        "contour_fn",
    )


UPGRADE_LEGACY_PARAMS_SQL = r"""
WITH p AS (SELECT * FROM presets WHERE preset = 'default_fp'),
""" + _SLIDE_FILE_SQL + r""",
f AS (SELECT s.slide_id, s.level_dims AS dims FROM sfiles s
      JOIN (SELECT slide_id, min(path) AS path FROM sfiles WHERE level_dims IS NOT NULL GROUP BY 1) m USING (slide_id, path)),
r AS (
  SELECT l.slide_id, l.a, f.dims, p.a_h, p.max_n_holes, p.line_thickness, p.contour_fn,
         CASE WHEN coalesce(l.seg_level, p.seg_level) < 0 THEN len(f.dims) + coalesce(l.seg_level, p.seg_level)
              ELSE coalesce(l.seg_level, p.seg_level) END AS idx
  FROM process_list l CROSS JOIN p LEFT JOIN f USING (slide_id)
  WHERE l.a IS NOT NULL
)
SELECT slide_id,
       CASE WHEN dims IS NOT NULL AND idx >= 0 AND idx < len(dims)
            THEN trunc(a * (dims[1].width::DOUBLE / dims[idx + 1].width) * (dims[1].height::DOUBLE / dims[idx + 1].height)
                       / 262144.0)::BIGINT END AS a_t,
       -1 AS seg_level, -1 AS vis_level, a_h, max_n_holes, line_thickness, contour_fn
FROM r
"""


def resolve_paths(spark: SparkSession, base: str) -> DataFrame:
    """Each cohort slide's file: its manifest path when listed, else a listed file with its stem.

    Slides with neither are reported in a written table of dropped slides.
    """
    resolved, dropped = resolve_paths_with_dropped(spark, base)
    dropped.write.mode("overwrite").parquet(job_folder(spark, "dropped_slides"))
    return resolved


def resolve_paths_with_dropped(spark: SparkSession, base: str):
    cohort = read_table(spark, base, "cohort", ["slide_id", "full_path"])
    listing = read_table(spark, base, "slide_files", ["path"])
    by_manifest = (
        cohort.join(listing, cohort.full_path == listing.path)
        .groupBy("slide_id")
        .agg(F.min("path").alias("path"))
        .withColumn("how", F.lit("manifest"))
    )
    by_stem = (
        listing.filter(is_slide_file("path"))
        .groupBy(stem("path").alias("slide_id"))
        .agg(F.min("path").alias("path"))
        .withColumn("how", F.lit("search"))
    )
    ids = cohort.select("slide_id").distinct()
    search = ids.join(by_manifest.select("slide_id"), "slide_id", "left_anti").join(by_stem, "slide_id")
    resolved = by_manifest.unionByName(search)
    dropped = ids.join(resolved.select("slide_id"), "slide_id", "left_anti")
    return resolved, dropped


RESOLVE_PATHS_SQL = r"""
WITH ids AS (SELECT DISTINCT slide_id FROM cohort),
m AS (
  SELECT c.slide_id, min(f.path) AS path FROM cohort c JOIN slide_files f ON c.full_path = f.path GROUP BY 1
), s AS (
  SELECT regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) AS slide_id, min(path) AS path
  FROM slide_files
  WHERE lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1)) IN ('svs', 'ndpi', 'tif', 'mrxs')
  GROUP BY 1
)
SELECT slide_id, path, 'manifest' AS how FROM m
UNION ALL
SELECT ids.slide_id, s.path, 'search' AS how FROM ids JOIN s USING (slide_id)
WHERE ids.slide_id NOT IN (SELECT slide_id FROM m)
"""


def run_report(spark: SparkSession, base: str) -> DataFrame:
    """Status per process-list slide after a patching run; the rewritten list is stored."""
    report = run_status(spark, base)
    out = job_folder(spark, "process_list")
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_status(spark: SparkSession, base: str) -> DataFrame:
    plist = read_table(spark, base, "process_list", ["slide_id", "process", "status"])
    done = read_table(spark, base, "patch_features", ["slide_id"]).distinct().withColumn("_done", F.lit(True))
    listing = read_table(spark, base, "slide_files", ["path", "level_dims"])
    slide_file = files.slide_file_per_slide(listing, require_levels=False)
    sized = files.best_level(files.slide_levels(slide_file.select("path", "level_dims")))
    per_slide = slide_file.join(sized.select("path", "too_large"), "path", "left").select(
        "slide_id", F.lit(True).alias("_file"), "too_large"
    )
    rows = plist.join(done, "slide_id", "left").join(per_slide, "slide_id", "left")
    todo = F.col("process") == 1
    status = (
        F.when(F.col("_done"), F.lit("already_exist"))
        .when(F.col("_file").isNull(), F.lit("missing_file"))
        .when(F.coalesce(F.col("too_large"), F.lit(False)), F.lit("failed_seg"))
        .otherwise(F.lit("processed"))
    )
    return rows.select(
        "slide_id",
        F.when(todo, F.lit(0)).otherwise(F.col("process")).cast("int").alias("process"),
        F.when(todo, status).otherwise(F.col("status")).alias("status"),
    )


RUN_REPORT_SQL = r"""
WITH """ + _SLIDE_FILE_SQL + r""",
f AS (SELECT s.slide_id, s.level_dims AS dims FROM sfiles s
      JOIN (SELECT slide_id, min(path) AS path FROM sfiles GROUP BY 1) m USING (slide_id, path)),
lv AS (
  SELECT slide_id, i - 1 AS level, dims[i].width * dims[i].height AS px,
         (dims[1].width::DOUBLE / dims[i].width + dims[1].height::DOUBLE / dims[i].height) / 2 AS ds
  FROM f, range(1, len(dims) + 1) t(i) WHERE dims IS NOT NULL
),
pick AS (SELECT slide_id, coalesce(max(level) FILTER (WHERE ds <= 64), 0) AS level FROM lv GROUP BY 1),
big AS (SELECT lv.slide_id, lv.px > 100000000 AS too_large FROM lv JOIN pick USING (slide_id, level))
SELECT p.slide_id,
       CASE WHEN p.process = 1 THEN 0 ELSE p.process END AS process,
       CASE WHEN p.process = 1 THEN
         CASE WHEN p.slide_id IN (SELECT slide_id FROM patch_features) THEN 'already_exist'
              WHEN f.slide_id IS NULL THEN 'missing_file'
              WHEN coalesce(big.too_large, false) THEN 'failed_seg'
              ELSE 'processed' END
       ELSE p.status END AS status
FROM process_list p LEFT JOIN f USING (slide_id) LEFT JOIN big USING (slide_id)
"""


def filter_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Cohort rows from the north or south lab labelled subtype a or b (exact match)."""
    cohort = read_table(spark, base, "cohort", ["case_id", "slide_id", "label", "full_path", "source"])
    return ops.filter_cohort(cohort, {"source": ["north_lab", "south_lab"], "label": ["subtype_a", "subtype_b"]})


FILTER_COHORT_SQL = r"""
SELECT case_id, slide_id, label, full_path, source FROM cohort
WHERE source IN ('north_lab', 'south_lab') AND label IN ('subtype_a', 'subtype_b')
"""


def encode_labels(spark: SparkSession, base: str) -> DataFrame:
    """Binary classes for labelled rows; unknown labels are written to a quarantine table."""
    encoded, quarantine = encode_labels_with_quarantine(spark, base)
    quarantine.write.mode("overwrite").parquet(job_folder(spark, "label_quarantine"))
    return encoded


def encode_labels_with_quarantine(spark: SparkSession, base: str):
    cohort = read_table(spark, base, "cohort", ["case_id", "slide_id", "label"])
    cleaned = cohort.select("case_id", "slide_id", clean_label("label").alias("label"), F.col("label").alias("_raw"))
    kept = cleaned.filter(F.col("label").isNotNull() & ~F.col("label").isin(IGNORED_LABELS))
    with_class = kept.withColumn("class", class_of("label", BINARY_CLASSES))
    encoded = with_class.filter(F.col("class").isNotNull()).select("case_id", "slide_id", "label", "class").distinct()
    quarantine = with_class.filter(F.col("class").isNull()).select("case_id", "slide_id", F.col("_raw").alias("label"))
    return encoded, quarantine


ENCODE_LABELS_SQL = r"""
SELECT DISTINCT case_id, slide_id, lower(trim(label)) AS label,
       CASE lower(trim(label)) WHEN 'subtype_a' THEN 0 ELSE 1 END AS class
FROM cohort
WHERE lower(trim(label)) IN ('subtype_a', 'subtype_b', 'subtype_c')
"""


def case_labels(spark: SparkSession, base: str) -> DataFrame:
    """Majority label per case, ties to the smaller class."""
    return majority_case_labels(_labelled_slides(spark, base))


_LAST_VALID = r"""
c AS (SELECT *, row_number() OVER () AS rn FROM cohort),
sl AS (
  SELECT slide_id, arg_max(case_id, rn) AS case_id, arg_max(source, rn) AS source,
         arg_max(CASE lower(trim(label)) WHEN 'subtype_a' THEN 0 WHEN 'subtype_b' THEN 1 ELSE 2 END, rn) AS label
  FROM c WHERE lower(trim(label)) IN ('subtype_a', 'subtype_b', 'subtype_c') GROUP BY slide_id
)"""

CASE_LABELS_SQL = r"""
WITH """ + _LAST_VALID + r""",
cl AS (SELECT case_id, label, count(*) AS n FROM sl GROUP BY 1, 2)
SELECT case_id, arg_max(label, n * 10 - label)::INTEGER AS label, sum(n)::INTEGER AS n_slides, count(*) > 1 AS mixed
FROM cl GROUP BY case_id
"""


def case_labels_max(spark: SparkSession, base: str) -> DataFrame:
    """Binary label per case: positive when any slide is positive."""
    slides = _labelled_slides(spark, base, BINARY_CLASSES)
    return slides.groupBy("case_id").agg(
        F.max("label").cast("int").alias("label"),
        F.count(F.lit(1)).cast("int").alias("n_slides"),
        F.sum("label").cast("int").alias("n_positive"),
    )


CASE_LABELS_MAX_SQL = r"""
WITH c AS (SELECT *, row_number() OVER () AS rn FROM cohort),
sl AS (
  SELECT slide_id, arg_max(case_id, rn) AS case_id,
         arg_max(CASE lower(trim(label)) WHEN 'subtype_a' THEN 0 ELSE 1 END, rn) AS label
  FROM c WHERE lower(trim(label)) IN ('subtype_a', 'subtype_b', 'subtype_c') GROUP BY slide_id
)
SELECT case_id, max(label)::INTEGER AS label, count(*)::INTEGER AS n_slides, sum(label)::INTEGER AS n_positive
FROM sl GROUP BY case_id
"""


def class_counts(spark: SparkSession, base: str) -> DataFrame:
    """Slides and cases per class, zeros for empty classes."""
    return ops.class_counts(_labelled_slides(spark, base))


CLASS_COUNTS_SQL = r"""
WITH """ + _LAST_VALID + r""",
cl AS (SELECT case_id, label, count(*) AS n FROM sl GROUP BY 1, 2),
cases AS (SELECT case_id, arg_max(label, n * 10 - label) AS label FROM cl GROUP BY case_id),
k AS (SELECT * FROM (VALUES (0, 'subtype_a'), (1, 'subtype_b'), (2, 'subtype_c')) t(label, label_name))
SELECT k.label::INTEGER AS label, k.label_name,
       (SELECT count(*) FROM sl WHERE sl.label = k.label) AS n_slides,
       (SELECT count(*) FROM cases WHERE cases.label = k.label) AS n_cases
FROM k
"""


def cohort_qc_report(spark: SparkSession, base: str) -> DataFrame:
    """One row per slide named anywhere, with where it appears and what is missing."""
    cohort = read_table(spark, base, "cohort", ["slide_id", "label"])
    plist = read_table(spark, base, "process_list", ["slide_id"])
    feats = read_table(spark, base, "patch_features", ["slide_id", "patch_id"])
    listing = read_table(spark, base, "slide_files", ["path"]).filter(is_slide_file("path"))
    in_cohort = cohort.groupBy("slide_id").agg(
        F.lit(True).alias("in_cohort"),
        F.count_distinct(class_of("label", SUBTYPE_CLASSES)).cast("int").alias("n_labels"),
    )
    in_plist = plist.select("slide_id").distinct().withColumn("in_process_list", F.lit(True))
    n_files = listing.groupBy(stem("path").alias("slide_id")).agg(F.count(F.lit(1)).cast("int").alias("n_files"))
    n_patches = feats.groupBy("slide_id").agg(F.count_distinct("patch_id").alias("n_patches"))
    ids = (
        cohort.select("slide_id")
        .union(plist.select("slide_id"))
        .union(feats.select("slide_id"))
        .union(listing.select(stem("path").alias("slide_id")))
        .distinct()
    )
    out = (
        ids.join(in_cohort, "slide_id", "left")
        .join(in_plist, "slide_id", "left")
        .join(n_files, "slide_id", "left")
        .join(n_patches, "slide_id", "left")
    )
    return out.select(
        "slide_id",
        F.coalesce("in_cohort", F.lit(False)).alias("in_cohort"),
        F.coalesce("in_process_list", F.lit(False)).alias("in_process_list"),
        F.coalesce("n_files", F.lit(0)).cast("int").alias("n_files"),
        F.coalesce("n_patches", F.lit(0)).cast("long").alias("n_patches"),
        (F.coalesce("n_labels", F.lit(0)) > 0).alias("label_ok"),
        F.coalesce("n_labels", F.lit(0)).cast("int").alias("n_labels"),
    )


COHORT_QC_REPORT_SQL = r"""
WITH files AS (
  SELECT regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) AS slide_id FROM slide_files
  WHERE lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1)) IN ('svs', 'ndpi', 'tif', 'mrxs')
), ids AS (
  SELECT slide_id FROM cohort UNION SELECT slide_id FROM process_list
  UNION SELECT slide_id FROM patch_features UNION SELECT slide_id FROM files
)
SELECT ids.slide_id,
       EXISTS (SELECT 1 FROM cohort c WHERE c.slide_id = ids.slide_id) AS in_cohort,
       EXISTS (SELECT 1 FROM process_list p WHERE p.slide_id = ids.slide_id) AS in_process_list,
       (SELECT count(*) FROM files f WHERE f.slide_id = ids.slide_id)::INTEGER AS n_files,
       (SELECT count(DISTINCT patch_id) FROM patch_features p WHERE p.slide_id = ids.slide_id) AS n_patches,
       EXISTS (SELECT 1 FROM cohort c WHERE c.slide_id = ids.slide_id
               AND lower(trim(c.label)) IN ('subtype_a', 'subtype_b', 'subtype_c')) AS label_ok,
       (SELECT count(DISTINCT lower(trim(c.label))) FROM cohort c WHERE c.slide_id = ids.slide_id
               AND lower(trim(c.label)) IN ('subtype_a', 'subtype_b', 'subtype_c'))::INTEGER AS n_labels
FROM ids
"""


def cap_slides_per_case(spark: SparkSession, base: str) -> DataFrame:
    """At most two reproducibly drawn slides per case."""
    return ops.cap_slides_per_case(read_table(spark, base, "cohort", ["case_id", "slide_id"]), n=2, seed=1)


def load_bags(spark: SparkSession, base: str) -> DataFrame:
    """Labelled slides with features: label, case, source, distinct patch count and vector length."""
    slides = _labelled_slides(spark, base, SUBTYPE_CLASSES, extra=("case_id", "source"))
    feats = read_table(spark, base, "patch_features", ["slide_id", "patch_id", "features"])
    sizes = feats.groupBy("slide_id").agg(
        F.count_distinct("patch_id").alias("n_patches"), F.max(F.size("features")).cast("int").alias("dim")
    )
    return slides.join(sizes, "slide_id").select("slide_id", "case_id", "source", "label", "n_patches", "dim")


LOAD_BAGS_SQL = r"""
WITH """ + _LAST_VALID + r""",
f AS (SELECT slide_id, count(DISTINCT patch_id) AS n_patches, max(len(features))::INTEGER AS dim
      FROM patch_features GROUP BY 1)
SELECT slide_id, case_id, source, label::INTEGER AS label, n_patches, dim FROM sl JOIN f USING (slide_id)
"""


def resume_pending_slides(spark: SparkSession, base: str) -> DataFrame:
    """Slides marked for processing whose features do not exist yet."""
    plist = read_table(spark, base, "process_list", ["slide_id", "process", "status"])
    done = read_table(spark, base, "patch_features", ["slide_id"])
    return plist.filter(F.col("process") == 1).join(done, "slide_id", "left_anti").select("slide_id", "status")


RESUME_PENDING_SLIDES_SQL = r"""
SELECT slide_id, status FROM process_list
WHERE process = 1 AND slide_id NOT IN (SELECT slide_id FROM patch_features)
"""


def validate_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Typed, de-duplicated cohort with label status; bad rows are written to quarantine."""
    checked = validate_cohort_rows(read_table(spark, base, "cohort"))
    checked.filter(F.col("status") != "ok").write.mode("overwrite").parquet(job_folder(spark, "cohort_quarantine"))
    return checked


REQUIRED_COHORT_COLUMNS = ["case_id", "slide_id", "label"]


def validate_cohort_rows(cohort: DataFrame) -> DataFrame:
    missing = [c for c in REQUIRED_COHORT_COLUMNS if c not in cohort.columns]
    if missing:
        raise ValueError(f"cohort lacks required columns: {missing}")
    typed = cohort.select(
        *[F.col(c).cast("string").alias(c) for c in REQUIRED_COHORT_COLUMNS],
        *[
            (F.col(c).cast("string") if c in cohort.columns else F.lit(None).cast("string")).alias(c)
            for c in ("full_path", "source")
        ],
    ).distinct()
    return ops.label_status(typed, SUBTYPE_CLASSES)


VALIDATE_COHORT_SQL = r"""
SELECT case_id, slide_id, label AS label_raw,
       CASE lower(trim(label)) WHEN 'subtype_a' THEN 0 WHEN 'subtype_b' THEN 1 WHEN 'subtype_c' THEN 2 END AS label,
       full_path, source,
       CASE WHEN label IS NULL OR trim(label) = '' THEN 'missing_label'
            WHEN lower(trim(label)) IN ('subtype_a', 'subtype_b', 'subtype_c') THEN 'ok'
            ELSE 'unknown_label' END AS status
FROM (SELECT DISTINCT case_id, slide_id, label, full_path, source FROM cohort)
"""


def load_fold_models(spark: SparkSession, base: str) -> DataFrame:
    """Per run and fold: tensor and parameter counts, branch and class counts, and a validity flag."""
    w = read_table(spark, base, "model_weights").dropDuplicates(["run_id", "fold", "name"])
    required = ["proj.w", "proj.b", "attn_a.w", "attn_a.b", "attn_b.w", "attn_b.b", "attn_c.w", "attn_c.b"]
    ok_shape = F.aggregate("shape", F.lit(1).cast("long"), lambda acc, d: acc * d) == F.size("values")
    head_c = F.col("name").rlike(r"^head\.[0-9]+\.w$")
    agg = w.groupBy("run_id", "fold").agg(
        F.count(F.lit(1)).cast("int").alias("n_tensors"),
        F.sum(F.size("values")).cast("long").alias("n_params"),
        F.max(F.when(F.col("name") == "attn_c.w", F.col("shape")[0])).cast("int").alias("n_branches"),
        F.max(F.when(F.col("name") == "head.w", F.col("shape")[0])).cast("int").alias("_head"),
        F.count(F.when(head_c, F.lit(1))).cast("int").alias("_heads"),
        F.bool_and(ok_shape).alias("_shapes"),
        F.collect_set("name").alias("_names"),
    )
    has_all = F.size(F.array_except(F.array(*[F.lit(n) for n in required]), F.col("_names"))) == 0
    return agg.select(
        "run_id",
        "fold",
        "n_tensors",
        "n_params",
        "n_branches",
        F.coalesce("_head", "_heads").alias("n_classes"),
        (F.col("_shapes") & has_all).alias("valid"),
    )


LOAD_FOLD_MODELS_SQL = r"""
WITH w AS (SELECT DISTINCT ON (run_id, fold, name) * FROM model_weights)
SELECT run_id, fold, count(*)::INTEGER AS n_tensors, sum(len("values"))::BIGINT AS n_params,
       max(CASE WHEN name = 'attn_c.w' THEN shape[1] END)::INTEGER AS n_branches,
       coalesce(max(CASE WHEN name = 'head.w' THEN shape[1] END),
                count(*) FILTER (WHERE regexp_full_match(name, 'head\.[0-9]+\.w')))::INTEGER AS n_classes,
       bool_and(list_reduce(shape, lambda a, b: a * b) = len("values"))
         AND count(*) FILTER (WHERE name IN ('proj.w', 'proj.b', 'attn_a.w', 'attn_a.b', 'attn_b.w', 'attn_b.b',
                                             'attn_c.w', 'attn_c.b')) = 8 AS valid
FROM w GROUP BY 1, 2
"""
