"""Evaluation jobs over saved predictions and training logs.

Every metric is grouped by run, fold and split, so one job covers all runs at
once. ROC areas are exact (ties count one half) and computed from distinct
scores with distributed prefix sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.labels import SUBTYPE_NAMES
from tessera.functions.ranking import join_on, pairwise_auc, prefix_sums, row_ranks
from tessera.operators import training_log
from tessera.sources.tables import read_ordered, read_table

BAG_WEIGHT = 0.7


def _predictions(spark, base):
    return read_table(spark, base, "slide_predictions", ["run_id", "fold", "split", "slide_id", "y", "y_hat", "probs"])


def prediction_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per prediction with the probability of each class in its own column."""
    p = _predictions(spark, base)
    return p.select(
        "run_id", "fold", "split", "slide_id", "y", "y_hat",
        *[F.try_element_at("probs", F.lit(c + 1)).alias(f"p_{c}") for c in range(3)],
    )


PREDICTION_TABLE_SQL = r"""
SELECT run_id, fold, split, slide_id, y, y_hat, probs[1] AS p_0, probs[2] AS p_1,
       CASE WHEN len(probs) >= 3 THEN probs[3] END AS p_2
FROM slide_predictions
"""


def error_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of wrongly classified slides and accuracy per run, fold and split."""
    p = _predictions(spark, base)
    agg = p.groupBy("run_id", "fold", "split").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("y") != F.col("y_hat")).cast("double")).alias("error")
    )
    return agg.withColumn("accuracy", 1.0 - F.col("error"))


ERROR_RATE_SQL = r"""
SELECT run_id, fold, split, count(*) AS n, avg((y <> y_hat)::DOUBLE) AS error, 1 - avg((y <> y_hat)::DOUBLE) AS accuracy
FROM slide_predictions GROUP BY 1, 2, 3
"""


def _class_grid(p: DataFrame) -> DataFrame:
    n_cls = p.groupBy("run_id").agg(F.max(F.size("probs")).alias("_c"))
    groups = p.select("run_id", "fold", "split").distinct().join(n_cls, "run_id")
    return groups.select("run_id", "fold", "split", F.explode(F.sequence(F.lit(0), F.col("_c") - 1)).alias("class"))


def class_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Correct predictions, count and recall per true class, every class of the run included."""
    p = _predictions(spark, base)
    counts = p.groupBy("run_id", "fold", "split", F.col("y").alias("class")).agg(
        F.count(F.when(F.col("y") == F.col("y_hat"), F.lit(1))).alias("correct"), F.count(F.lit(1)).alias("count")
    )
    out = _class_grid(p).join(counts, ["run_id", "fold", "split", "class"], "left")
    return out.select(
        "run_id", "fold", "split", F.col("class").cast("int"),
        F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.try_divide(F.col("correct").cast("double"), F.col("count")).alias("acc"),
    )


CLASS_ACCURACY_SQL = r"""
WITH g AS (SELECT DISTINCT p.run_id, p.fold, p.split, c.n FROM slide_predictions p
           JOIN (SELECT run_id, max(len(probs)) AS n FROM slide_predictions GROUP BY 1) c USING (run_id)),
k AS (SELECT run_id, fold, split, cl AS class FROM g, range(n) t(cl)),
a AS (SELECT run_id, fold, split, y AS class, count(*) FILTER (WHERE y = y_hat) AS correct, count(*) AS cnt
      FROM slide_predictions GROUP BY 1, 2, 3, 4)
SELECT k.run_id, k.fold, k.split, k.class::INTEGER AS class, coalesce(a.correct, 0) AS correct,
       coalesce(a.cnt, 0) AS count, a.correct::DOUBLE / a.cnt AS acc
FROM k LEFT JOIN a USING (run_id, fold, split, class)
"""


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact binary ROC area of the class-1 probability per fold and split (binary run)."""
    p = _predictions(spark, base).filter((F.col("run_id") == "r_bin") & F.col("y").isin(0, 1))
    scored = p.select("fold", "split", F.col("probs")[1].alias("score"), "y")
    return pairwise_auc(scored, ["fold", "split"], "score", F.col("y") == 1)


_AUC_PAIRS = r"""
pairs AS (SELECT a.g1, a.g2, a.g3,
                 sum(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END) AS num, count(*) AS den
          FROM pos a JOIN neg b ON a.g1 IS NOT DISTINCT FROM b.g1 AND a.g2 IS NOT DISTINCT FROM b.g2
               AND a.g3 IS NOT DISTINCT FROM b.g3
          GROUP BY 1, 2, 3)"""

ROC_AUC_SQL = r"""
WITH p AS (SELECT fold AS g1, split AS g2, 0 AS g3, probs[2] AS s, y FROM slide_predictions
           WHERE run_id = 'r_bin' AND y IN (0, 1)),
pos AS (SELECT * FROM p WHERE y = 1), neg AS (SELECT * FROM p WHERE y = 0),
""" + _AUC_PAIRS + r""",
g AS (SELECT g1, g2, g3, count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg FROM p GROUP BY 1, 2, 3)
SELECT g.g1 AS fold, g.g2 AS split, n_pos, n_neg, CASE WHEN n_pos > 0 AND n_neg > 0 THEN num / den END AS auc
FROM g LEFT JOIN pairs USING (g1, g2, g3)
"""


def roc_corners(scores: DataFrame, keys: list[str]) -> DataFrame:
    """Corner points of the ROC curve of every group in ``keys``, from ``score`` and ``positive``.

    Points run from (0, 0), which has no threshold, to (1, 1) by falling threshold; those on the straight line between their neighbours are
    left out. Groups with one kind of rows only give nothing.
    """
    counts = scores.groupBy(*keys, "score").agg(F.count_if("positive").alias("up"), F.count_if(~F.col("positive")).alias("right"))
    steps = prefix_sums(counts, keys, [-F.col("score")], {"_up": F.col("up"), "_right": F.col("right"), "_place": F.lit(1)}).filter(
        (F.col("_up_total") > 0) & (F.col("_right_total") > 0)
    )
    # A point is a corner unless the curve leaves it in the direction in which it came.
    following = steps.select(
        *keys, (F.col("_place_before") - 1).alias("_place_before"), F.col("up").alias("next_up"), F.col("right").alias("next_right")
    )
    bends = join_on(steps, following, [*keys, "_place_before"], "left").filter(
        F.col("next_up").isNull() | (F.col("up") * F.col("next_right") != F.col("right") * F.col("next_up"))
    )
    corners = row_ranks(bends.select(
        *keys, "score", ((F.col("_right_before") + F.col("right")) / F.col("_right_total")).alias("fpr"),
        ((F.col("_up_before") + F.col("up")) / F.col("_up_total")).alias("tpr"),
    ), keys, [-F.col("score")])
    points = corners.select(*keys, F.col("rank").cast("int").alias("point"), F.col("score").alias("threshold"), "fpr", "tpr")
    start = {"point": F.lit(0), "threshold": F.lit(None).cast("double"), "fpr": F.lit(0.0), "tpr": F.lit(0.0)}
    return points.unionByName(points.filter("point = 1").withColumns(start))


def roc_curves(spark: SparkSession, base: str) -> DataFrame:
    """Corner points of every fold's ROC curves: class 1 of the binary run, each class of the other against the rest."""
    p = _predictions(spark, base).dropDuplicates(["run_id", "fold", "slide_id"])
    each = p.select("run_id", "fold", "split", "y", F.posexplode("probs").alias("class", "score"), F.size("probs").alias("n"))
    each = each.filter((F.col("n") > 2) | ((F.col("class") == 1) & F.col("y").isin(0, 1)))
    return roc_corners(each.withColumn("positive", F.col("y") == F.col("class")), ["run_id", "fold", "split", "class"])


ROC_CURVES_SQL = r"""
WITH p AS (
  SELECT run_id, fold, split, c::INTEGER AS class, probs[c + 1] AS s, (y = c)::INT AS pos
  FROM slide_predictions, range(len(probs)) t(c) WHERE len(probs) > 2 OR (c = 1 AND y IN (0, 1))
), d AS (
  SELECT run_id, fold, split, class, s, sum(pos) AS up, sum(1 - pos) AS rt FROM p GROUP BY ALL
), c AS (
  SELECT *, sum(up) OVER w AS tp, sum(rt) OVER w AS fp, lead(up) OVER o AS nup, lead(rt) OVER o AS nrt,
         sum(up) OVER g AS np, sum(rt) OVER g AS nn
  FROM d WINDOW g AS (PARTITION BY run_id, fold, split, class), o AS (PARTITION BY run_id, fold, split, class ORDER BY s DESC),
                w AS (PARTITION BY run_id, fold, split, class ORDER BY s DESC ROWS UNBOUNDED PRECEDING)
), k AS (SELECT * FROM c WHERE np > 0 AND nn > 0 AND (nup IS NULL OR up * nrt <> rt * nup))
SELECT run_id, fold, split, class, (row_number() OVER (PARTITION BY run_id, fold, split, class ORDER BY s DESC))::INTEGER AS point,
       s AS threshold, fp / nn AS fpr, tp / np AS tpr FROM k
UNION ALL SELECT DISTINCT run_id, fold, split, class, 0, NULL, 0.0, 0.0 FROM k
"""


def _one_vs_rest(p: DataFrame, group_cols, classes_col="_classes") -> DataFrame:
    rows = p.select(*group_cols, "y", "probs", F.explode(classes_col).alias("class"))
    rows = rows.select(*group_cols, "class", F.element_at("probs", F.col("class") + 1).alias("score"), "y")
    return pairwise_auc(rows, [*group_cols, "class"], "score", F.col("y") == F.col("class"))


def macro_auc(spark: SparkSession, base: str) -> DataFrame:
    """One-versus-rest ROC area per class and their mean over classes present (three-class run)."""
    p = _predictions(spark, base).filter(F.col("run_id") == "r_sub").withColumn(
        "_classes", F.sequence(F.lit(0), F.lit(len(SUBTYPE_NAMES) - 1))
    )
    per_class = _one_vs_rest(p, ["fold", "split"])
    groups = p.select("fold", "split").distinct()
    wide = per_class.groupBy("fold", "split").agg(
        *[F.max(F.when(F.col("class") == c, F.col("auc"))).alias(f"auc_{c}") for c in range(len(SUBTYPE_NAMES))],
        F.avg("auc").alias("macro_auc"),
    )
    return groups.join(wide, ["fold", "split"], "left")


MACRO_AUC_SQL = r"""
WITH base AS (SELECT fold, split, y, probs FROM slide_predictions WHERE run_id = 'r_sub'),
p AS (SELECT fold AS g1, split AS g2, c AS g3, probs[c + 1] AS s, (y = c) AS pos FROM base, range(3) t(c)),
pos AS (SELECT * FROM p WHERE pos), neg AS (SELECT * FROM p WHERE NOT pos),
""" + _AUC_PAIRS + r""",
per AS (SELECT g1, g2, g3, num / den AS auc FROM pairs)
SELECT b.fold, b.split,
       max(auc) FILTER (WHERE g3 = 0) AS auc_0, max(auc) FILTER (WHERE g3 = 1) AS auc_1,
       max(auc) FILTER (WHERE g3 = 2) AS auc_2, avg(auc) AS macro_auc
FROM (SELECT DISTINCT fold, split FROM base) b LEFT JOIN per ON b.fold = per.g1 AND b.split = per.g2
GROUP BY 1, 2
"""


def micro_auc(spark: SparkSession, base: str) -> DataFrame:
    """One ROC area over all (slide, class) pairs of the three-class run."""
    p = _predictions(spark, base).filter(F.col("run_id") == "r_sub")
    pairs = p.select("fold", "split", "y", F.posexplode("probs").alias("class", "score"))
    auc = pairwise_auc(pairs, ["fold", "split"], "score", F.col("y") == F.col("class"))
    return auc.select("fold", "split", (F.col("n_pos") + F.col("n_neg")).alias("n_pairs"), "auc")


MICRO_AUC_SQL = r"""
WITH p AS (SELECT fold AS g1, split AS g2, 0 AS g3, probs[c + 1] AS s, (y = c) AS pos
           FROM slide_predictions, range(len(probs)) t(c) WHERE run_id = 'r_sub'),
pos AS (SELECT * FROM p WHERE pos), neg AS (SELECT * FROM p WHERE NOT pos),
""" + _AUC_PAIRS + r""",
g AS (SELECT g1, g2, g3, count(*) AS n_pairs FROM p GROUP BY 1, 2, 3)
SELECT g1 AS fold, g2 AS split, n_pairs, num / den AS auc FROM g LEFT JOIN pairs USING (g1, g2, g3)
"""


def fold_summary(spark: SparkSession, base: str) -> DataFrame:
    """Validation and test AUC and accuracy per run and fold."""
    p = _predictions(spark, base)
    n_cls = p.groupBy("run_id").agg(F.max(F.size("probs")).alias("_c"))
    p = p.join(F.broadcast(n_cls), "run_id").withColumn(
        "_classes",
        F.when(F.col("_c") == 2, F.array(F.lit(1))).otherwise(F.sequence(F.lit(0), F.col("_c") - 1)),
    )
    per_class = _one_vs_rest(p, ["run_id", "fold", "split"])
    auc = per_class.groupBy("run_id", "fold", "split").agg(F.avg("auc").alias("auc"))
    acc = p.groupBy("run_id", "fold", "split").agg(F.avg((F.col("y") == F.col("y_hat")).cast("double")).alias("acc"))
    both = acc.join(auc, ["run_id", "fold", "split"], "left")
    folds = p.select("run_id", "fold").distinct()
    out = folds
    for s in ("val", "test"):
        part = both.filter(F.col("split") == s).select(
            "run_id", "fold", F.col("auc").alias(f"{s}_auc"), F.col("acc").alias(f"{s}_acc")
        )
        out = out.join(part, ["run_id", "fold"], "left")
    return out.select("run_id", "fold", "val_auc", "test_auc", "val_acc", "test_acc")


FOLD_SUMMARY_SQL = r"""
WITH c AS (SELECT run_id, max(len(probs)) AS n FROM slide_predictions GROUP BY 1),
b AS (SELECT p.*, c.n FROM slide_predictions p JOIN c USING (run_id)),
p AS (SELECT run_id AS g1, fold::VARCHAR || '/' || split AS g2, k AS g3, probs[k + 1] AS s, (y = k) AS pos
      FROM b, range(n) t(k) WHERE n > 2 OR k = 1),
pos AS (SELECT * FROM p WHERE pos), neg AS (SELECT * FROM p WHERE NOT pos),
""" + _AUC_PAIRS + r""",
auc AS (SELECT g1 AS run_id, g2, avg(num / den) AS auc FROM pairs GROUP BY 1, 2),
acc AS (SELECT run_id, fold, split, fold::VARCHAR || '/' || split AS g2, avg((y = y_hat)::DOUBLE) AS acc
        FROM slide_predictions GROUP BY 1, 2, 3),
m AS (SELECT acc.run_id, acc.fold, acc.split, acc.acc, auc.auc FROM acc LEFT JOIN auc USING (run_id, g2))
SELECT f.run_id, f.fold,
       max(auc) FILTER (WHERE split = 'val') AS val_auc, max(auc) FILTER (WHERE split = 'test') AS test_auc,
       max(acc) FILTER (WHERE split = 'val') AS val_acc, max(acc) FILTER (WHERE split = 'test') AS test_acc
FROM (SELECT DISTINCT run_id, fold FROM slide_predictions) f LEFT JOIN m USING (run_id, fold)
GROUP BY 1, 2
"""


def ranked_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Top three class names and probabilities per slide, with its bag size."""
    p = _predictions(spark, base).filter(F.col("run_id") == "r_sub")
    names = F.array(*[F.lit(n) for n in SUBTYPE_NAMES])
    ranked = p.select(
        "fold",
        "slide_id",
        F.array_sort(
            F.transform("probs", lambda v, i: F.struct((-v).alias("neg"), i.alias("cls"), v.alias("prob")))
        ).alias("_r"),
    )
    rows = ranked.select("fold", "slide_id", F.posexplode(F.slice("_r", 1, 3)).alias("_pos", "_e"))
    sizes = read_table(spark, base, "patch_features", ["slide_id", "patch_id"]).groupBy("slide_id").agg(
        F.count_distinct("patch_id").alias("n_patches")
    )
    out = rows.join(sizes, "slide_id", "left")
    return out.select(
        "fold",
        "slide_id",
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_e.cls").cast("int").alias("class"),
        F.element_at(names, F.col("_e.cls") + 1).alias("name"),
        F.col("_e.prob").alias("prob"),
        F.coalesce("n_patches", F.lit(0)).cast("long").alias("n_patches"),
    )


RANKED_PREDICTIONS_SQL = r"""
WITH r AS (
  SELECT fold, slide_id, c AS class, probs[c + 1] AS prob,
         row_number() OVER (PARTITION BY fold, slide_id ORDER BY probs[c + 1] DESC, c) AS rank
  FROM slide_predictions, range(len(probs)) t(c) WHERE run_id = 'r_sub'
), n AS (SELECT slide_id, count(DISTINCT patch_id) AS n_patches FROM patch_features GROUP BY 1)
SELECT fold, r.slide_id, rank::INTEGER AS rank, class::INTEGER AS class,
       ['subtype_a', 'subtype_b', 'subtype_c'][class + 1] AS name, prob, coalesce(n.n_patches, 0) AS n_patches
FROM r LEFT JOIN n USING (slide_id) WHERE rank <= 3
"""


def auc_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Binary test ROC area per fold and contributing site (the slide's last cohort row)."""
    cohort = read_ordered(spark, base, "cohort", ["slide_id", "source"])
    src = cohort.groupBy("slide_id").agg(F.max_by("source", F.struct("_file", "_row")).alias("source"))
    p = _predictions(spark, base).filter((F.col("run_id") == "r_bin") & (F.col("split") == "test"))
    rows = p.join(src, "slide_id", "left").select("fold", "source", F.col("probs")[1].alias("score"), "y")
    auc = pairwise_auc(rows, ["fold", "source"], "score", F.col("y") == 1)
    return auc.select("fold", "source", (F.col("n_pos") + F.col("n_neg")).alias("n"), "auc")


AUC_BY_SOURCE_SQL = r"""
WITH c AS (SELECT slide_id, source, row_number() OVER () AS rn FROM cohort),
src AS (SELECT slide_id, arg_max(source, rn) AS source FROM c GROUP BY 1),
p AS (SELECT fold AS g1, source AS g2, 0 AS g3, probs[2] AS s, y FROM slide_predictions LEFT JOIN src USING (slide_id)
      WHERE run_id = 'r_bin' AND split = 'test'),
pos AS (SELECT * FROM p WHERE y = 1), neg AS (SELECT * FROM p WHERE y <> 1),
""" + _AUC_PAIRS + r""",
g AS (SELECT g1, g2, g3, count(*) AS n, count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y <> 1) AS n_neg
      FROM p GROUP BY 1, 2, 3)
SELECT g.g1 AS fold, g.g2 AS source, n, CASE WHEN n_pos > 0 AND n_neg > 0 THEN num / den END AS auc
FROM g LEFT JOIN pairs ON g.g1 = pairs.g1 AND g.g2 IS NOT DISTINCT FROM pairs.g2
"""


def bag_loss(spark: SparkSession, base: str) -> DataFrame:
    """Per saved prediction: cross-entropy, smooth multi-class hinge loss and the weighted total."""
    p = _predictions(spark, base)
    neg_inf = F.lit(float("-inf"))
    logp = F.transform("probs", lambda v: F.when(v > 0, F.log(v)).otherwise(neg_inf))
    rows = p.select("run_id", "fold", "slide_id", "y", logp.alias("s"))
    s_y = F.element_at("s", F.col("y") + 1)
    terms = F.transform(
        "s", lambda v, j: F.exp(F.when(j == F.col("y"), F.lit(0.0)).otherwise(1.0 + v - s_y))
    )
    total = F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)
    svm = F.when(s_y == neg_inf, F.lit(float("inf"))).otherwise(F.log(total))
    ce = -s_y
    return rows.select("run_id", "fold", "slide_id", ce.alias("ce"), svm.alias("svm"), (BAG_WEIGHT * ce).alias("total"))


BAG_LOSS_SQL = r"""
WITH s AS (
  SELECT run_id, fold, slide_id, y,
         [CASE WHEN v > 0 THEN ln(v) ELSE '-inf'::DOUBLE END FOR v IN probs] AS s
  FROM slide_predictions
)
SELECT run_id, fold, slide_id, -s[y + 1] AS ce,
       CASE WHEN s[y + 1] = '-inf'::DOUBLE THEN 'inf'::DOUBLE
            ELSE ln(list_sum([exp(CASE WHEN j = y THEN 0 ELSE 1 + s[j + 1] - s[y + 1] END) FOR j IN range(len(s))]))
       END AS svm,
       0.7 * -s[y + 1] AS total
FROM s
"""


def epoch_curves(spark: SparkSession, base: str) -> DataFrame:
    """Per-epoch learning curves, the latest logged entry winning after restarts."""
    return training_log.latest_entries(read_table(spark, base, "epoch_log"))


EPOCH_CURVES_SQL = r"""
SELECT run_id, fold, split, epoch, arg_max(bag_loss, logged_at) AS bag_loss, arg_max(inst_loss, logged_at) AS inst_loss,
       arg_max(error, logged_at) AS error, arg_max(auc, logged_at) AS auc
FROM epoch_log GROUP BY 1, 2, 3, 4
"""


def early_stopping(spark: SparkSession, base: str) -> DataFrame:
    """Replayed early stopping per run and fold: best validation epoch and stop epoch."""
    log = training_log.latest_entries(read_table(spark, base, "epoch_log"))
    return training_log.replay_early_stopping(log)


def select_best_config(spark: SparkSession, base: str) -> DataFrame:
    """Tuning runs ranked by mean best validation loss over folds, with validation AUC at the best epochs."""
    log = training_log.latest_entries(read_table(spark, base, "epoch_log"))
    stops = training_log.replay_early_stopping(log)
    val = log.filter(F.col("split") == "val").select("run_id", "fold", F.col("epoch").alias("best_epoch"), "auc")
    joined = join_on(stops, val, ["run_id", "fold", "best_epoch"], "left")
    per_run = joined.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.avg("best_loss").alias("mean_best_loss"),
        F.avg("auc").alias("mean_val_auc"),
    )
    order = Window.orderBy(F.col("mean_best_loss").asc_nulls_last(), F.col("run_id"))
    return per_run.withColumn("rank", F.row_number().over(order).cast("int"))
