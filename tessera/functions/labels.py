"""Label cleaning, class maps and per-slide / per-case label resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Valid label names of the three-class subtyping task, in class order.
SUBTYPE_NAMES = ["subtype_a", "subtype_b", "subtype_c"]
SUBTYPE_CLASSES = {"subtype_a": 0, "subtype_b": 1, "subtype_c": 2}
# The binary task folds subtypes b and c into the positive class.
BINARY_CLASSES = {"subtype_a": 0, "subtype_b": 1, "subtype_c": 1}
# Label values that mean "no label" rather than an error.
IGNORED_LABELS = ["unknown", "n/a"]


def clean_label(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def class_of(col: str | Column, mapping: dict[str, int]) -> Column:
    """Class number of a cleaned label, null when the label is not in ``mapping``."""
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(lookup, clean_label(col)).cast("int")


def slide_labels(cohort_ordered: DataFrame, mapping: dict[str, int], extra=("case_id",)) -> DataFrame:
    """One row per slide with a valid label: the last valid row in table order wins.

    ``cohort_ordered`` must carry the table-order columns ``_file`` and ``_row``.
    Returns ``slide_id, label`` plus the ``extra`` columns taken from that row.
    A plain aggregation (``max_by``), so a slide listed many times costs one
    partial state per task.
    """
    valid = cohort_ordered.withColumn("_label", class_of("label", mapping)).filter(F.col("_label").isNotNull())
    payload = F.struct(F.col("_label").alias("label"), *[F.col(c) for c in extra])
    agg = valid.groupBy("slide_id").agg(F.max_by(payload, F.struct("_file", "_row")).alias("_p"))
    return agg.select("slide_id", *[F.col(f"_p.{c}").alias(c) for c in ("label", *extra)])


def majority_case_labels(slides: DataFrame) -> DataFrame:
    """Majority label per case from ``slide_id, case_id, label``; ties to the smaller class.

    Returns ``case_id, label, n_slides, mixed``.
    """
    per_label = slides.groupBy("case_id", "label").agg(F.count(F.lit(1)).alias("_n"))
    return per_label.groupBy("case_id").agg(
        (-F.max(F.struct(F.col("_n"), (-F.col("label")).alias("_neg")))["_neg"]).cast("int").alias("label"),
        F.sum("_n").cast("int").alias("n_slides"),
        (F.count(F.lit(1)) > 1).alias("mixed"),
    )
