"""Jobs that score feature bags with saved attention models.

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame. Weights come from ``model_weights``; patches from
``patch_features`` (a patch extracted twice counts once).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.labels import BINARY_CLASSES, SUBTYPE_CLASSES, class_of, majority_case_labels, slide_labels
from tessera.functions.ranking import pairwise_auc
from tessera.operators import geometry as geo
from tessera.operators import mil, tiling
from tessera.plans.annotations import annotation_rings
from tessera.session import job_folder, store_step
from tessera.sources.tables import ORDER_COLS, read_ordered, read_table

BINARY_RUN = "r_bin"
SUBTYPE_RUN = "r_sub"


def _bags(spark: SparkSession, base: str) -> DataFrame:
    return mil.distinct_patches(read_ordered(spark, base, "patch_features", ["patch_id", "slide_id", "x", "y", "features"]))


def _models(spark: SparkSession, base: str, run: str, folds=None):
    return mil.load_models(read_table(spark, base, "model_weights"), run, folds)


def _scored(spark, base, run, folds=None, **kw):
    models = _models(spark, base, run, folds)
    return models, mil.score_patches(_bags(spark, base), models, **kw)


def project_instances(spark: SparkSession, base: str) -> DataFrame:
    """First model layer per distinct patch: relu(proj.w · x + proj.b)."""
    _, scored = _scored(spark, base, BINARY_RUN, [0])
    return scored.select("patch_id", "slide_id", "h")


def gated_attention_scores(spark: SparkSession, base: str) -> DataFrame:
    """Raw gated attention of every patch for each branch of the three-class model."""
    _, scored = _scored(spark, base, SUBTYPE_RUN, [0], with_hidden=False)
    return scored.select(
        "patch_id", "slide_id", F.posexplode("a").alias("branch", "score")
    ).select("patch_id", "slide_id", F.col("branch").cast("int"), "score")


def attention_weights(spark: SparkSession, base: str) -> DataFrame:
    """Softmax of the three-class model's attention over each slide's patches, per branch."""
    w = mil.attention_weights(*mil.score_bags(_bags(spark, base), _models(spark, base, SUBTYPE_RUN, [0])))
    return w.select("patch_id", "slide_id", F.col("branch").cast("int"), "weight")


def attention_pool(spark: SparkSession, base: str) -> DataFrame:
    """Attention-weighted slide embedding per branch of the three-class model."""
    _, pooled = mil.score_bags(_bags(spark, base), _models(spark, base, SUBTYPE_RUN, [0]), with_scores=False)
    return pooled.select("slide_id", F.col("branch").cast("int"), F.col("n_patches").cast("long"), "m")


def _slide_predictions(spark, base, run, folds=None, with_scores=True):
    """The attention of every patch (or None) and the predictions of every slide, from one pass over the features."""
    models = _models(spark, base, run, folds)
    scores, pooled = mil.score_bags(_bags(spark, base), models, with_scores)
    return scores, mil.predict_bags(pooled, models)


def predict_single_branch(spark: SparkSession, base: str) -> DataFrame:
    """Every fold of the binary model on every slide with patches."""
    _, preds = _slide_predictions(spark, base, BINARY_RUN, with_scores=False)
    return preds.select(
        "fold",
        "slide_id",
        F.col("logits")[0].alias("logit_0"),
        F.col("logits")[1].alias("logit_1"),
        F.col("probs")[0].alias("p_0"),
        F.col("probs")[1].alias("p_1"),
        "y_hat",
    )


def predict_multi_branch(spark: SparkSession, base: str) -> DataFrame:
    """Every fold of the three-class model (one attention branch and head per class)."""
    _, preds = _slide_predictions(spark, base, SUBTYPE_RUN, with_scores=False)
    return preds.select(
        "fold",
        "slide_id",
        *[F.col("probs")[c].alias(f"p_{c}") for c in range(3)],
        "y_hat",
    )


def attention_map(spark: SparkSession, base: str) -> DataFrame:
    """Raw attention of each patch from the branch of its slide's predicted class."""
    scored, preds = _slide_predictions(spark, base, SUBTYPE_RUN, [0])
    joined = scored.join(preds.select("fold", "slide_id", "y_hat"), ["fold", "slide_id"])
    return joined.select(
        "patch_id", "slide_id", "x", "y", "y_hat", F.element_at("a", F.col("y_hat") + 1).alias("score")
    )


def slide_explanation_top5(spark: SparkSession, base: str) -> DataFrame:
    """Predicted class of the binary model and the five highest-attention patches per slide.

    The five are chosen with a per-slide row limit, which Spark applies before the shuffle. Only they are
    ranked: their percentile is 100 × the average ascending rank, from the slide's scores below and equal to theirs.
    """
    scored, preds = _slide_predictions(spark, base, BINARY_RUN, [0])
    scores = scored.select("slide_id", "patch_id", "x", "y", F.col("a")[0].alias("score"))
    order = Window.partitionBy("slide_id").orderBy(F.col("score").desc(), F.col("patch_id"))
    top = store_step(scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= 5), "top_patches")
    # All scores above the fifth are among the five, so counting those that reach it is enough.
    chosen = top.groupBy("slide_id").agg(F.min("score").alias("least"))
    sizes = scores.join(chosen, "slide_id").groupBy("slide_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("score") == F.col("least")).alias("n_least")
    )
    same = Window.partitionBy("slide_id", "score")
    above = F.rank().over(Window.partitionBy("slide_id").orderBy(F.col("score").desc())) - 1
    tied = F.when(F.col("score") == F.col("least"), F.col("n_least")).otherwise(F.count("*").over(same))
    ranked = top.join(chosen, "slide_id").join(sizes, "slide_id").withColumn("avg_rank", F.col("n") - above - (tied - 1) / 2)
    out = ranked.join(preds.select("slide_id", "y_hat", F.col("probs")[1].alias("p_1")), "slide_id")
    return out.select(
        "slide_id", F.col("rank").cast("int"), "y_hat", "p_1", "patch_id", "x", "y", "score",
        (100.0 * F.col("avg_rank") / F.col("n")).alias("pct"),
    )


def predict_max_instance(spark: SparkSession, base: str) -> DataFrame:
    """Max-instance prediction: the patch with the highest class-1 probability decides."""
    models = _models(spark, base, BINARY_RUN, [0])
    inst = mil.instance_scores(_bags(spark, base), models)
    best = inst.groupBy("slide_id").agg(
        F.max_by(
            F.struct("patch_id", "logits", "probs"),
            F.struct(F.col("probs")[1], -F.col("patch_id")),
        ).alias("b")
    )
    return best.select(
        "slide_id",
        F.col("b.patch_id").alias("patch_id"),
        F.col("b.logits")[0].alias("logit_0"),
        F.col("b.logits")[1].alias("logit_1"),
        F.col("b.probs")[1].alias("p_1"),
        F.when(F.col("b.probs")[1] > F.col("b.probs")[0], 1).otherwise(0).alias("y_hat"),
    )


def predict_max_instance_multiclass(spark: SparkSession, base: str) -> DataFrame:
    """Multi-class max-instance prediction: the largest (patch, class) probability
    picks both the patch and the class."""
    models = _models(spark, base, SUBTYPE_RUN, [0])
    inst = mil.instance_scores(_bags(spark, base), models)
    per_patch = inst.select(
        "slide_id",
        "patch_id",
        F.array_max("probs").alias("prob"),
        (F.array_position("probs", F.array_max("probs")) - 1).cast("int").alias("cls"),
    )
    best = per_patch.groupBy("slide_id").agg(
        F.max_by(F.struct("patch_id", "cls", "prob"), F.struct(F.col("prob"), -F.col("patch_id"))).alias("b")
    )
    return best.select(
        "slide_id", F.col("b.patch_id").alias("patch_id"), F.col("b.cls").alias("y_hat"), F.col("b.prob").alias("prob")
    )


# Rows per slide kept for pseudo-labels on each side.
PSEUDO_LABEL_K = 8


def instance_loss(spark: SparkSession, base: str) -> DataFrame:
    """Per labelled slide: mean cross-entropy of its class's two-way instance head
    on the top-k (target 1) and bottom-k (target 0) attention patches."""
    models, scored = _scored(spark, base, BINARY_RUN, [0])
    model = models[0]
    labels = slide_labels(read_ordered(spark, base, "cohort", ["case_id", "slide_id", "label"]), BINARY_CLASSES)
    base_rows = scored.select("slide_id", "patch_id", "h", F.col("a")[0].alias("score"))
    top_w = Window.partitionBy("slide_id").orderBy(F.col("score").desc(), "patch_id")
    bottom_w = Window.partitionBy("slide_id").orderBy(F.col("score").asc(), "patch_id")
    top = base_rows.withColumn("_r", F.row_number().over(top_w)).filter(F.col("_r") <= PSEUDO_LABEL_K)
    bottom = base_rows.withColumn("_r", F.row_number().over(bottom_w)).filter(F.col("_r") <= PSEUDO_LABEL_K)
    sizes = base_rows.groupBy("slide_id").agg(F.count(F.lit(1)).alias("_n"))
    picked = (
        top.withColumn("target", F.lit(1))
        .unionByName(bottom.withColumn("target", F.lit(0)))
        .join(sizes, "slide_id")
        .filter(F.col("_r") <= F.least(F.col("_n"), F.lit(PSEUDO_LABEL_K)))
        .join(labels.select("slide_id", "label"), "slide_id")
    )
    schema = T.StructType([
        T.StructField("slide_id", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("target", T.IntegerType()),
        T.StructField("ce", T.DoubleType()),
    ])

    def run(frames):
        for pdf in frames:
            if pdf.empty:
                continue
            h = np.stack(pdf["h"].map(np.asarray).values)
            ce = np.empty(len(pdf))
            for cls in pdf["label"].unique():
                rows = (pdf["label"] == cls).values
                z = model.pseudo_label_logits(h[rows], int(cls))
                zmax = z.max(axis=1, keepdims=True)
                lse = (zmax + np.log(np.exp(z - zmax).sum(axis=1, keepdims=True)))[:, 0]
                t = pdf["target"].values[rows]
                ce[rows] = lse - z[np.arange(len(t)), t]
            yield pd.DataFrame({
                "slide_id": pdf["slide_id"].values,
                "label": pdf["label"].astype("int32").values,
                "target": pdf["target"].astype("int32").values,
                "ce": ce,
            })

    losses = picked.select("slide_id", "label", "target", "h").mapInPandas(run, schema)
    return losses.groupBy("slide_id", "label").agg(
        (F.count(F.lit(1)) / 2).cast("int").alias("k"), F.avg("ce").alias("inst_loss")
    )


# Quantile grid of the percentile sketch.
SKETCH_POINTS = 1000


def approx_attention_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Per-patch attention percentile from a per-slide quantile sketch.

    The sketch is a mergeable aggregate, so a slide of any size is summarised
    without gathering its patches. The counts of grid quantiles below and
    at-or-below a score give its rank within n / ``SKETCH_POINTS``, i.e. within
    0.1 percentile points plus the sketch error.
    """
    _, scored = _scored(spark, base, BINARY_RUN, [0], with_hidden=False)
    scores = scored.select("patch_id", "slide_id", F.col("a")[0].alias("score"))
    grid = [i / SKETCH_POINTS for i in range(SKETCH_POINTS + 1)]
    sketch = scores.groupBy("slide_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("score", grid, 100_000).alias("q")
    )
    est = scores.join(sketch, "slide_id")
    c_lt = F.size(F.filter("q", lambda v: v < F.col("score")))
    c_le = F.size(F.filter("q", lambda v: v <= F.col("score")))
    step = F.col("n") / SKETCH_POINTS
    lt_hat = F.greatest(c_lt - 1, F.lit(0)) * step
    le_hat = F.least(F.col("n").cast("double"), c_le * step)
    return est.select(
        "patch_id", "slide_id", "score", (100.0 * (lt_hat + le_hat + 1) / (2.0 * F.col("n"))).alias("pct")
    )


def evaluate_fold_models(spark: SparkSession, base: str) -> DataFrame:
    """Score every labelled slide with each saved fold of the binary model.

    Writes the predictions partitioned by fold and one summary row per fold
    (slides, binary ROC area of p_1, accuracy), and returns the predictions.
    """
    _, preds = _slide_predictions(spark, base, BINARY_RUN, with_scores=False)
    labels = slide_labels(read_ordered(spark, base, "cohort", ["case_id", "slide_id", "label"]), BINARY_CLASSES)
    joined = preds.join(labels.select("slide_id", F.col("label").alias("y")), "slide_id")
    rows = joined.select(
        "fold",
        "slide_id",
        F.col("y").cast("int"),
        "y_hat",
        F.col("probs")[0].alias("p_0"),
        F.col("probs")[1].alias("p_1"),
    )
    out = job_folder(spark, "evaluation")
    rows.write.mode("overwrite").partitionBy("fold").parquet(f"{out}/predictions")
    stored = spark.read.parquet(f"{out}/predictions")
    auc = pairwise_auc(stored, ["fold"], "p_1", F.col("y") == 1)
    acc = stored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("y") == F.col("y_hat")).cast("double")).alias("accuracy")
    )
    acc.join(auc.select("fold", "auc"), "fold", "left").write.mode("overwrite").parquet(f"{out}/summary")
    return stored.select("fold", "slide_id", "y", "y_hat", "p_0", "p_1")


def evaluate_cases(spark: SparkSession, base: str) -> DataFrame:
    """Patient-level evaluation of the three-class fold models: all slides of a held-out case are one bag.

    A slide belongs to the case of its last validly labelled row, else of its last row. A case counts in a fold if the saved
    predictions hold out all its labelled slides there; it is a test case if they all are test slides. Writes one summary row per fold and
    split and returns one row per fold and case.
    """
    cohort = read_ordered(spark, base, "cohort", ["case_id", "slide_id", "label"])
    labelled = slide_labels(cohort, SUBTYPE_CLASSES)
    place = F.struct(class_of("label", SUBTYPE_CLASSES).isNotNull(), *[F.col(c) for c in ORDER_COLS])
    owners = cohort.groupBy("slide_id").agg(F.max_by("case_id", place).alias("case_id"))
    predicted = read_table(spark, base, "slide_predictions", ["run_id", "fold", "slide_id", "split"]).filter(
        F.col("run_id") == SUBTYPE_RUN
    ).select("fold", "slide_id", "split").distinct()
    cases = majority_case_labels(labelled)
    held_out = store_step(
        labelled.join(predicted, "slide_id").groupBy("fold", "case_id").agg(
            F.count_distinct("slide_id").alias("n"), F.when(F.bool_and(F.col("split") == "test"), "test").otherwise("val").alias("split")
        ).join(cases, "case_id").filter("n = n_slides").select("fold", "case_id", "split", F.col("label").alias("y")),
        "held_out_cases",
    )
    patches = _bags(spark, base).join(owners.join(held_out.select("case_id").distinct(), "case_id", "left_semi"), "slide_id")
    counts = patches.groupBy("case_id").agg(F.count_distinct("slide_id").alias("n_slides"))
    models = _models(spark, base, SUBTYPE_RUN)
    _, pooled = mil.score_bags(patches.drop("slide_id").withColumnRenamed("case_id", "slide_id"), models, with_scores=False)
    scored = mil.predict_bags(pooled, models).withColumnRenamed("slide_id", "case_id")
    rows = store_step(
        held_out.join(scored, ["fold", "case_id"]).join(counts, "case_id").select(
            "fold", "case_id", "split", "n_slides", "n_patches", "y", "y_hat", *[F.col("probs")[c].alias(f"p_{c}") for c in range(3)]
        ),
        "case_evaluation",
    )
    each = rows.select("fold", "split", "y", F.posexplode(F.array("p_0", "p_1", "p_2")).alias("class", "score"))
    areas = pairwise_auc(each, ["fold", "split", "class"], "score", F.col("y") == F.col("class")).groupBy("fold", "split").agg(
        F.avg("auc").alias("auc")
    )
    summary = rows.groupBy("fold", "split").agg(
        F.count("*").alias("n_cases"), F.avg((F.col("y") == F.col("y_hat")).cast("double")).alias("accuracy")
    )
    summary.join(areas, ["fold", "split"], "left").write.parquet(f"{job_folder(spark, 'case_evaluation')}/summary")
    return rows


def attention_in_annotations(spark: SparkSession, base: str) -> DataFrame:
    """How well the binary model's attention separates patches inside drawn outlines from those outside, per annotated slide.

    A patch is inside when its centre lies in or on any ring. ``auc`` is the share of pairs in which the inside patch has the
    higher score, ties counting half. Patches lie on the 256 px grid, so their centres share rows.
    """
    half = tiling.PATCH // 2
    rings = annotation_rings(spark, base).select(
        "slide_id", F.lit(0).alias("region_id"), F.struct("annot_id", "rank").alias("ring_id"), "points"
    )
    annotated = rings.select("slide_id").distinct()
    patches = _bags(spark, base).join(annotated, "slide_id", "left_semi")
    scores, _ = mil.score_bags(patches, _models(spark, base, BINARY_RUN, [0]))
    centres = scores.select(
        "slide_id", F.lit(0).alias("region_id"), "patch_id", (F.col("x") + half).alias("px"), (F.col("y") + half).alias("py")
    )
    tests = geo.probe_rings(centres, geo.ring_edges(rings, tiling.PATCH, origin=half), ["patch_id"])
    inside = tests.filter(F.col("on_edge") | F.col("inside")).select("patch_id", F.lit(True).alias("inside")).distinct()
    marked = scores.select("slide_id", "patch_id", F.col("a")[0].alias("score")).join(inside, "patch_id", "left")
    return pairwise_auc(marked, ["slide_id"], "score", F.coalesce("inside", F.lit(False))).select(
        "slide_id", F.col("n_pos").alias("n_inside"), F.col("n_neg").alias("n_outside"), "auc"
    )
