"""Cohort preparation: manifests, parameters, paths, labels and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.labels import SUBTYPE_NAMES, class_of, clean_label, majority_case_labels
from tessera.functions.paths import case_from_folder, is_slide_file, stem
from tessera.functions.ranking import seeded_draw
from pyspark.sql import Window

# Parameter columns shared by presets and process lists.
SEG_PARAMS = [
    "seg_level", "sthresh", "mthresh", "close", "use_otsu", "a_t", "a_h", "max_n_holes", "vis_level",
    "line_thickness", "white_thresh", "black_thresh", "use_padding", "contour_fn",
]
ID_LIST_PARAMS = ["keep_ids", "exclude_ids"]


def build_manifest(listing: DataFrame, slide_labels: DataFrame) -> DataFrame:
    """Manifest of slides found on disk with a valid label.

    ``slide_labels`` has ``slide_id, label`` (one row per slide). A slide seen
    under several paths keeps the smallest path; the case is the holding
    folder, or the slide itself when it lies directly in a root.
    """
    files = listing.filter(is_slide_file("path")).select(stem("path").alias("slide_id"), "path")
    first = files.groupBy("slide_id").agg(F.min("path").alias("full_path"))
    joined = first.join(slide_labels, "slide_id")
    return joined.select(
        case_from_folder("full_path").alias("case_id"), "slide_id", "label", "full_path"
    )


def parse_id_list(col) -> F.Column:
    """``'0, 7'`` → [0, 7]; ``none``, empty or null → []. Entries that aren't numbers are left out."""
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    parts = F.array_compact(F.transform(F.split(text, ","), lambda s: F.trim(s).try_cast("int")))
    return F.when(text.isNull() | (text == "") | (F.lower(text) == "none"), F.array().cast("array<int>")).otherwise(
        parts
    )


def resolve_params(process_list: DataFrame, preset: DataFrame) -> DataFrame:
    """Each slide's own parameter value, else the preset's; id lists parsed.

    ``preset`` is one row; it is joined as a one-row side, so no shuffle of the
    process list happens.
    """
    p = preset.select(*[F.col(c).alias(f"_p_{c}") for c in SEG_PARAMS + ID_LIST_PARAMS])
    joined = process_list.crossJoin(F.broadcast(p.limit(1)))
    cols = []
    for c in SEG_PARAMS:
        v = F.coalesce(F.col(c), F.col(f"_p_{c}"))
        if c == "contour_fn":
            v = F.when(v == "four_pt_easy", F.lit("four_pt")).otherwise(v)
        cols.append(v.alias(c))
    for c in ID_LIST_PARAMS:
        cols.append(parse_id_list(F.coalesce(F.col(c), F.col(f"_p_{c}"))).alias(c))
    return joined.select("slide_id", *cols)


def cap_slides_per_case(pairs: DataFrame, n: int | None, seed: int = 1) -> DataFrame:
    """At most ``n`` slides per case, drawn by a seeded hash of the ids.

    The per-case row limit is a literal, so Spark keeps only n rows per case in
    each task before shuffling.
    """
    distinct = pairs.select("case_id", "slide_id").distinct()
    if not n:
        return distinct
    order = Window.partitionBy("case_id").orderBy(seeded_draw(seed, "case_id", "slide_id"), "slide_id")
    return distinct.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= n).drop("_r")


def class_counts(slides: DataFrame, names=SUBTYPE_NAMES) -> DataFrame:
    """Slides and cases per class, every class present even when empty."""
    spark = slides.sparkSession
    classes = spark.createDataFrame([(i, nm) for i, nm in enumerate(names)], "label int, label_name string")
    per_slide = slides.groupBy("label").agg(F.count(F.lit(1)).alias("n_slides"))
    per_case = majority_case_labels(slides).groupBy("label").agg(F.count(F.lit(1)).alias("n_cases"))
    out = classes.join(per_slide, "label", "left").join(per_case, "label", "left")
    return out.select(
        "label",
        "label_name",
        F.coalesce("n_slides", F.lit(0)).cast("long").alias("n_slides"),
        F.coalesce("n_cases", F.lit(0)).cast("long").alias("n_cases"),
    )


def label_status(cohort: DataFrame, mapping: dict[str, int]) -> DataFrame:
    """Adds ``label_raw``, ``label`` (class or null) and ``status``
    (``ok``, ``missing_label`` or ``unknown_label``)."""
    cleaned = clean_label("label")
    cls = class_of("label", mapping)
    status = (
        F.when(cleaned.isNull() | (cleaned == ""), F.lit("missing_label"))
        .when(cls.isNull(), F.lit("unknown_label"))
        .otherwise(F.lit("ok"))
    )
    return cohort.select(
        "case_id",
        "slide_id",
        F.col("label").alias("label_raw"),
        F.when(status == "ok", cls).alias("label"),
        "full_path",
        "source",
        status.alias("status"),
    )


def filter_cohort(cohort: DataFrame, allowed: dict[str, list]) -> DataFrame:
    """Rows whose every listed column is in its list of allowed values (exact match)."""
    cond = F.lit(True)
    for col, values in allowed.items():
        cond = cond & F.col(col).isin(list(values))
    return cohort.filter(F.coalesce(cond, F.lit(False)))
