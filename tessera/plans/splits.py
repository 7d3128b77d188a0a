"""Patient-safe train/validation/test splits and their layouts.

Splits are drawn per case (patient) and stratified by the case's voted label.
Draws are seeded hashes of (seed, fold, case_id), so they do not depend on row
order or partitioning, and exact per-class quotas come from distributed ranks
rather than a window holding a whole class in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.labels import SUBTYPE_CLASSES, SUBTYPE_NAMES, majority_case_labels, slide_labels
from tessera.functions.ranking import row_ranks, seeded_draw
from tessera.operators.cohort import class_counts
from tessera.session import job_folder
from tessera.sources.tables import read_ordered, read_table

N_FOLDS = 10
SEED = 1
HOLDOUT_FRACTION = "0.1"
LABEL_FRACTIONS = ["0.1", "0.25", "0.5", "0.75", "1"]
# Source whose cases form the fixed held-out test set.
FIXED_TEST_SOURCE = "mobile_unit"


def labelled_slides(spark: SparkSession, base: str) -> DataFrame:
    cohort = read_ordered(spark, base, "cohort", ["case_id", "slide_id", "label", "source"])
    return slide_labels(cohort, SUBTYPE_CLASSES, extra=("case_id", "source"))


def labelled_cases(spark: SparkSession, base: str) -> DataFrame:
    return majority_case_labels(labelled_slides(spark, base))


def _classes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i,) for i in range(len(SUBTYPE_NAMES))], "label int")


def holdout_quotas(cases: DataFrame, classes: DataFrame, fraction: str = HOLDOUT_FRACTION) -> DataFrame:
    """Per class: case count and the validation/test quota, n × fraction rounded half to even.

    Exact decimal arithmetic, so 85 × 0.1 is 8.5 and rounds to 8.
    """
    counts = cases.groupBy("label").agg(F.count(F.lit(1)).alias("n_cases"))
    q = F.bround(F.col("n_cases").cast("decimal(20,0)") * F.lit(fraction).cast("decimal(10,4)")).cast("long")
    out = classes.join(counts, "label", "left").fillna(0, ["n_cases"])
    return out.select("label", F.col("n_cases").cast("long"), q.alias("val"), q.alias("test")).withColumn(
        "train", F.col("n_cases") - F.col("val") - F.col("test")
    )


def split_quotas(spark: SparkSession, base: str) -> DataFrame:
    """Validation and test case quotas per class."""
    return holdout_quotas(labelled_cases(spark, base), _classes(spark))


_CASES_SQL = r"""
c AS (SELECT *, row_number() OVER () AS rn FROM cohort),
sl AS (
  SELECT slide_id, arg_max(case_id, rn) AS case_id, arg_max(source, rn) AS source,
         arg_max(CASE lower(trim(label)) WHEN 'subtype_a' THEN 0 WHEN 'subtype_b' THEN 1 ELSE 2 END, rn) AS label
  FROM c WHERE lower(trim(label)) IN ('subtype_a', 'subtype_b', 'subtype_c') GROUP BY slide_id
),
cl AS (SELECT case_id, label, count(*) AS n FROM sl GROUP BY 1, 2),
cases AS (SELECT case_id, arg_max(label, n * 10 - label) AS label FROM cl GROUP BY case_id)"""

SPLIT_QUOTAS_SQL = r"""
WITH """ + _CASES_SQL + r""",
k AS (SELECT * FROM (VALUES (0), (1), (2)) t(label)),
n AS (SELECT k.label, (SELECT count(*) FROM cases WHERE cases.label = k.label) AS n_cases FROM k)
SELECT label::INTEGER AS label, n_cases,
       round_even(n_cases * 0.1::DECIMAL(10, 4), 0)::BIGINT AS val,
       round_even(n_cases * 0.1::DECIMAL(10, 4), 0)::BIGINT AS test,
       n_cases - 2 * round_even(n_cases * 0.1::DECIMAL(10, 4), 0)::BIGINT AS train
FROM n
"""


def _fold_draws(cases: DataFrame, n_folds: int, seed: int) -> DataFrame:
    folds = cases.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
    return folds.withColumn("_draw", seeded_draw(seed, "fold", "case_id"))


def stratified_case_splits(cases: DataFrame, quotas: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Independent stratified draws per fold: per class, the first q drawn cases
    are validation, the next q test, the rest train."""
    draws = _fold_draws(cases, n_folds, seed)
    ranked = row_ranks(draws, ["fold", "label"], [F.col("_draw"), F.col("case_id")])
    joined = ranked.join(F.broadcast(quotas.select("label", F.col("val").alias("_q"))), "label")
    split = (
        F.when(F.col("rank") <= F.col("_q"), F.lit("val"))
        .when(F.col("rank") <= 2 * F.col("_q"), F.lit("test"))
        .otherwise(F.lit("train"))
    )
    return joined.select(F.col("fold").cast("int"), "case_id", F.col("label").cast("int"), split.alias("split"))


def stratified_splits(spark: SparkSession, base: str) -> DataFrame:
    """Ten independent stratified train/validation/test draws of cases."""
    cases = labelled_cases(spark, base)
    return stratified_case_splits(cases, holdout_quotas(cases, _classes(spark)))


def splits_with_fixed_test(spark: SparkSession, base: str) -> DataFrame:
    """Folds sharing one held-out test set (cases from the fixed source); validation
    is drawn per fold from the other cases."""
    slides = labelled_slides(spark, base)
    cases = majority_case_labels(slides)
    fixed = slides.filter(F.col("source") == FIXED_TEST_SOURCE).select("case_id").distinct()
    quotas = holdout_quotas(cases, _classes(spark))
    tests = cases.join(fixed, "case_id", "left_semi")
    pool = cases.join(fixed, "case_id", "left_anti")
    draws = _fold_draws(pool, N_FOLDS, SEED)
    ranked = row_ranks(draws, ["fold", "label"], [F.col("_draw"), F.col("case_id")])
    ranked = ranked.join(F.broadcast(quotas.select("label", F.col("val").alias("_q"))), "label")
    pooled = ranked.select(
        F.col("fold").cast("int"),
        "case_id",
        F.col("label").cast("int"),
        F.when(F.col("rank") <= F.col("_q"), F.lit("val")).otherwise(F.lit("train")).alias("split"),
    )
    fixed_rows = tests.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(N_FOLDS - 1)))).select(
        F.col("fold").cast("int"), "case_id", F.col("label").cast("int"), F.lit("test").alias("split")
    )
    return pooled.unionByName(fixed_rows)


def label_fraction(spark: SparkSession, base: str) -> DataFrame:
    """The first ceil(n × frac) cases per class in case-id order, for each fraction."""
    cases = labelled_cases(spark, base)
    ranked = row_ranks(cases, ["label"], [F.col("case_id")])
    fracs = F.array(*[F.lit(f).cast("decimal(10,4)") for f in LABEL_FRACTIONS])
    exploded = ranked.withColumn("frac", F.explode(fracs))
    keep = F.col("rank") <= F.ceil(F.col("group_n").cast("decimal(20,0)") * F.col("frac"))
    return exploded.filter(keep).select(F.col("frac").cast("double"), "case_id", F.col("label").cast("int"))


LABEL_FRACTION_SQL = r"""
WITH """ + _CASES_SQL + r""",
r AS (SELECT case_id, label, row_number() OVER (PARTITION BY label ORDER BY case_id) AS rk,
             count(*) OVER (PARTITION BY label) AS n FROM cases),
f AS (SELECT * FROM (VALUES (0.1::DECIMAL(10, 4)), (0.25), (0.5), (0.75), (1)) t(frac))
SELECT f.frac::DOUBLE AS frac, case_id, label::INTEGER AS label FROM r, f WHERE rk <= ceil(n * f.frac)
"""


def create_splits_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Split job: voted case labels, ten stratified folds, slides inheriting their
    case's split. Writes the per-fold wide, one-hot and descriptor layouts and a
    class summary, and fails if a case or slide falls in two splits of a fold."""
    slides = labelled_slides(spark, base)
    cases = majority_case_labels(slides)
    case_splits = stratified_case_splits(cases, holdout_quotas(cases, _classes(spark)))
    slide_splits = slides.select("slide_id", "case_id", "label").join(
        case_splits.select("fold", "case_id", "split"), "case_id"
    )
    out = job_folder(spark, "splits")
    slide_splits.write.mode("overwrite").partitionBy("fold").parquet(f"{out}/membership")
    stored = spark.read.parquet(f"{out}/membership")
    keyed = stored.withColumn("run_id", F.lit("splits"))
    wide_layout(keyed, ["train", "val", "test"]).write.mode("overwrite").partitionBy("fold").parquet(f"{out}/wide")
    onehot_layout(keyed).write.mode("overwrite").partitionBy("fold").parquet(f"{out}/onehot")
    descriptor_layout(keyed.withColumn("y", F.col("label")), len(SUBTYPE_NAMES), ["train", "val", "test"]).write.mode(
        "overwrite"
    ).parquet(f"{out}/descriptor")
    class_counts(slides).write.mode("overwrite").parquet(f"{out}/class_summary")
    leaks = stored.groupBy("fold", "case_id").agg(F.count_distinct("split").alias("_k")).filter("_k > 1")
    slide_leaks = stored.groupBy("fold", "slide_id").agg(F.count_distinct("split").alias("_k")).filter("_k > 1")
    if leaks.limit(1).count() or slide_leaks.limit(1).count():
        raise AssertionError("a case or slide falls in two splits of one fold")
    return stored.select(F.col("fold").cast("int"), "slide_id", "case_id", F.col("label").cast("int"), "split")


def wide_layout(membership: DataFrame, splits) -> DataFrame:
    """One column per split, aligned by position (slide ids sorted), padded with nulls."""
    ranked = row_ranks(membership.select("run_id", "fold", "split", "slide_id"),
                       ["run_id", "fold", "split"], [F.col("slide_id")])
    ranked = ranked.withColumn("position", (F.col("rank") - 1).cast("int"))
    wide = None
    for s in splits:
        part = ranked.filter(F.col("split") == s).select("run_id", "fold", "position", F.col("slide_id").alias(s))
        wide = part if wide is None else wide.join(part, ["run_id", "fold", "position"], "full")
    return wide


def wide_to_membership(wide: DataFrame, splits) -> DataFrame:
    """Read a wide layout back into (run_id, fold, split, slide_id) rows, dropping the padding."""
    stacked = wide.unpivot(["run_id", "fold", "position"], list(splits), "split", "slide_id")
    return stacked.filter(F.col("slide_id").isNotNull()).select("run_id", "fold", "split", "slide_id")


def onehot_layout(membership: DataFrame) -> DataFrame:
    return membership.select(
        "run_id",
        "fold",
        "slide_id",
        (F.col("split") == "train").alias("train"),
        (F.col("split") == "val").alias("val"),
        (F.col("split") == "test").alias("test"),
    )


def descriptor_layout(membership: DataFrame, n_classes, splits) -> DataFrame:
    """Slide counts per (run, fold, class) and split; every class gets a row."""
    if isinstance(n_classes, int):
        grid = membership.select("run_id", "fold").distinct().withColumn(
            "label", F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1)))
        )
    else:
        grid = n_classes
    counts = membership.groupBy("run_id", "fold", F.col("y").alias("label")).agg(
        *[F.count(F.when(F.col("split") == s, F.lit(1))).alias(s) for s in splits]
    )
    out = grid.join(counts, ["run_id", "fold", "label"], "left")
    return out.select(
        "run_id", "fold", F.col("label").cast("int"), *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in splits]
    )


def _predictions(spark, base):
    return read_table(spark, base, "slide_predictions", ["run_id", "fold", "split", "slide_id", "y", "y_hat", "probs"])


def select_split(spark: SparkSession, base: str) -> DataFrame:
    """Cohort slides in the validation or test split of fold 0 of the three-class run."""
    preds = _predictions(spark, base).filter(
        (F.col("run_id") == "r_sub") & (F.col("fold") == 0) & F.col("split").isin("val", "test")
    )
    ids = read_table(spark, base, "cohort", ["slide_id"]).distinct()
    return ids.join(preds.select("slide_id", "split"), "slide_id")


SELECT_SPLIT_SQL = r"""
SELECT DISTINCT c.slide_id, p.split FROM cohort c JOIN slide_predictions p ON c.slide_id = p.slide_id
WHERE p.run_id = 'r_sub' AND p.fold = 0 AND p.split IN ('val', 'test')
"""


def splits_wide(spark: SparkSession, base: str) -> DataFrame:
    """Per run and fold: validation and test slide ids side by side by position."""
    return wide_layout(_predictions(spark, base), ["val", "test"]).select(
        "run_id", "fold", "position", "val", "test"
    )


SPLITS_WIDE_SQL = r"""
WITH r AS (SELECT run_id, fold, split, slide_id,
                  (row_number() OVER (PARTITION BY run_id, fold, split ORDER BY slide_id) - 1)::INTEGER AS position
           FROM slide_predictions),
v AS (SELECT run_id, fold, position, slide_id AS val FROM r WHERE split = 'val'),
t AS (SELECT run_id, fold, position, slide_id AS test FROM r WHERE split = 'test')
SELECT coalesce(v.run_id, t.run_id) AS run_id, coalesce(v.fold, t.fold) AS fold,
       coalesce(v.position, t.position) AS position, v.val, t.test
FROM v FULL OUTER JOIN t ON v.run_id = t.run_id AND v.fold = t.fold AND v.position = t.position
"""


def splits_onehot(spark: SparkSession, base: str) -> DataFrame:
    """One row per (run, fold, slide) with a boolean per split."""
    return onehot_layout(_predictions(spark, base))


SPLITS_ONEHOT_SQL = r"""
SELECT run_id, fold, slide_id, split = 'train' AS train, split = 'val' AS val, split = 'test' AS test
FROM slide_predictions
"""


def split_descriptor(spark: SparkSession, base: str) -> DataFrame:
    """Slide counts per class and split for each run and fold, zeros for missing classes."""
    preds = _predictions(spark, base)
    n_cls = preds.groupBy("run_id").agg(F.max(F.size("probs")).alias("_c"))
    grid = (
        preds.select("run_id", "fold").distinct().join(n_cls, "run_id")
        .withColumn("label", F.explode(F.sequence(F.lit(0), F.col("_c") - 1))).drop("_c")
    )
    return descriptor_layout(preds, grid, ["val", "test"])


SPLIT_DESCRIPTOR_SQL = r"""
WITH g AS (SELECT DISTINCT p.run_id, p.fold, c.n FROM slide_predictions p
           JOIN (SELECT run_id, max(len(probs)) AS n FROM slide_predictions GROUP BY 1) c USING (run_id)),
k AS (SELECT run_id, fold, l AS label FROM g, range(n) t(l))
SELECT k.run_id, k.fold, k.label::INTEGER AS label,
       (SELECT count(*) FROM slide_predictions p WHERE p.run_id = k.run_id AND p.fold = k.fold AND p.y = k.label AND p.split = 'val') AS val,
       (SELECT count(*) FROM slide_predictions p WHERE p.run_id = k.run_id AND p.fold = k.fold AND p.y = k.label AND p.split = 'test') AS test
FROM k
"""


def split_leakage(spark: SparkSession, base: str) -> DataFrame:
    """Cases with slides in both validation and test of the same fold."""
    pairs = read_table(spark, base, "cohort", ["slide_id", "case_id"]).distinct()
    joined = _predictions(spark, base).join(pairs, "slide_id")
    agg = joined.groupBy("run_id", "fold", "case_id").agg(
        F.count_distinct(F.when(F.col("split") == "val", F.col("slide_id"))).alias("n_val"),
        F.count_distinct(F.when(F.col("split") == "test", F.col("slide_id"))).alias("n_test"),
    )
    return agg.filter((F.col("n_val") >= 1) & (F.col("n_test") >= 1))


SPLIT_LEAKAGE_SQL = r"""
WITH pairs AS (SELECT DISTINCT slide_id, case_id FROM cohort)
SELECT run_id, fold, case_id,
       count(DISTINCT CASE WHEN split = 'val' THEN p.slide_id END) AS n_val,
       count(DISTINCT CASE WHEN split = 'test' THEN p.slide_id END) AS n_test
FROM slide_predictions p JOIN pairs USING (slide_id)
GROUP BY 1, 2, 3
HAVING n_val >= 1 AND n_test >= 1
"""


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Per labelled slide: total slides over the size of its class."""
    slides = labelled_slides(spark, base)
    sizes = slides.groupBy("label").agg(F.count(F.lit(1)).alias("_k"))
    sizes = sizes.withColumn("_n", F.sum("_k").over(Window.partitionBy()))
    out = slides.join(F.broadcast(sizes), "label")
    return out.select("slide_id", F.col("label").cast("int"), (F.col("_n") / F.col("_k")).alias("weight"))


CLASS_WEIGHTS_SQL = r"""
WITH """ + _CASES_SQL + r"""
SELECT slide_id, label::INTEGER AS label,
       (SELECT count(*) FROM sl)::DOUBLE / count(*) OVER (PARTITION BY label) AS weight
FROM sl
"""


def epoch_order(slides: DataFrame, mode: str = "shuffled", seed: int = SEED, epoch: int = 0) -> DataFrame:
    """Bag order of one epoch without replacement: ``sequential`` (slide-id order) or
    ``shuffled`` (a seeded hash of epoch and slide). Adds ``position`` from 0; the rank
    is distributed, so no task holds the whole list."""
    keyed = slides.withColumn("_g", F.lit(0))
    if mode == "sequential":
        order = [F.col("slide_id")]
    else:
        order = [seeded_draw(seed, F.lit(epoch), "slide_id"), F.col("slide_id")]
    ranked = row_ranks(keyed, ["_g"], order)
    return ranked.select(*slides.columns, (F.col("rank") - 1).alias("position"))


def epoch_sample(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """One epoch of N class-balanced draws with replacement (N labelled slides).

    Draw d picks a class uniformly by hash(seed, d), then a slide of that class
    uniformly by a second hash; the slide is found by an equi-join on
    (class, rank) with the ranked slides.
    """
    slides = labelled_slides(spark, base).select("slide_id", "label")
    ranked = row_ranks(slides, ["label"], [F.col("slide_id")])
    # One small number per class comes to the driver; the draws are generated in parallel.
    sizes = sorted((r["label"], r["_size"]) for r in ranked.groupBy("label").agg(F.max("group_n").alias("_size")).collect())
    n = sum(size for _, size in sizes)
    if n == 0:
        return spark.createDataFrame([], "draw bigint, slide_id string, label int")
    labels = F.array(*[F.lit(lbl) for lbl, _ in sizes])
    counts = F.array(*[F.lit(size) for _, size in sizes])
    idx = (F.pmod(F.xxhash64(F.lit(seed), F.lit("class"), "id"), F.lit(len(sizes))) + 1).cast("int")
    draws = spark.range(n).select(
        F.col("id").alias("draw"),
        F.element_at(labels, idx).alias("label"),
        (F.pmod(F.xxhash64(F.lit(seed), F.lit("slide"), "id"), F.element_at(counts, idx)) + 1).alias("rank"),
    )
    return draws.join(ranked.select("label", "rank", "slide_id"), ["label", "rank"]).select(
        "draw", "slide_id", F.col("label").cast("int")
    )
