"""Exact ranks and prefix sums inside groups, without one task per group.

A window partitioned by slide puts every patch of a slide into one task; a
slide holding a third of all patches would then sit in a single task. The
helpers here range-partition on (group, order) instead, so a large group is
spread over many tasks, compute prefix sums inside each range partition, and
add the totals of the earlier partitions of the same group. The result is
exact and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

_UNBOUNDED = Window.unboundedPreceding


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where nulls match nulls; the right side's key columns are dropped."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_exprs: Sequence[Column],
    weights: dict[str, Column],
) -> DataFrame:
    """Per row, for each weight ``w``: ``w_before`` (sum over rows of its group
    that sort strictly before it) and ``w_total`` (sum over the group).

    Rows must be unique in (group, order); ties must be resolved by the caller,
    usually by aggregating to distinct keys first.

    The range-partitioned rows are stored with their partition tag before they
    are used. Planned twice, the range exchange would sample its boundaries
    twice, and the tags of the rows and of the partition totals would disagree.
    """
    checkpoint_root(df.sparkSession)
    names = list(weights)
    base = df.select("*", *[expr.alias(name) for name, expr in weights.items()])
    ranged = (
        base.repartitionByRange(*[F.col(g) for g in group_cols], *order_exprs)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    local_w = Window.partitionBy(*group_cols, "_pid").orderBy(*order_exprs).rowsBetween(_UNBOUNDED, -1)
    local = ranged.select(
        "*", *[F.coalesce(F.sum(n).over(local_w), F.lit(0)).alias(f"{n}_local") for n in names]
    )
    parts = ranged.groupBy(*group_cols, "_pid").agg(*[F.sum(n).alias(f"{n}_part") for n in names])
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(_UNBOUNDED, -1)
    whole = Window.partitionBy(*group_cols)
    parts = parts.select(
        *group_cols,
        "_pid",
        *[F.coalesce(F.sum(f"{n}_part").over(earlier), F.lit(0)).alias(f"{n}_offset") for n in names],
        *[F.sum(f"{n}_part").over(whole).alias(f"{n}_total") for n in names],
    )
    out = join_on(local, parts, [*group_cols, "_pid"])
    return out.select(
        *df.columns,
        *[(F.col(f"{n}_local") + F.col(f"{n}_offset")).alias(f"{n}_before") for n in names],
        *[F.col(f"{n}_total") for n in names],
    )


def row_ranks(df: DataFrame, group_cols: Sequence[str], order_exprs: Sequence[Column]) -> DataFrame:
    """Adds ``rank`` (1-based row number) and ``group_n`` inside each group.

    ``order_exprs`` must make rows unique inside a group.
    """
    out = prefix_sums(df, group_cols, order_exprs, {"_one": F.lit(1).cast("long")})
    return out.select(
        *df.columns,
        (F.col("_one_before") + 1).alias("rank"),
        F.col("_one_total").alias("group_n"),
    )


def average_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Average ascending rank of every row's value inside its group.

    Adds ``n_below`` (rows with a smaller value), ``n_tied`` (rows with the same
    value, itself included), ``group_n`` and ``avg_rank`` = n_below + (n_tied + 1) / 2.
    Values are first reduced to distinct (group, value) pairs, so heavy ties
    cost nothing.
    """
    distinct = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("n_tied"))
    stats = prefix_sums(distinct, group_cols, [F.col(value_col)], {"_cnt": F.col("n_tied")})
    stats = stats.select(
        *group_cols,
        value_col,
        "n_tied",
        F.col("_cnt_before").alias("n_below"),
        F.col("_cnt_total").alias("group_n"),
    )
    out = join_on(df, stats, [*group_cols, value_col])
    return out.withColumn("avg_rank", F.col("n_below") + (F.col("n_tied") + 1) / 2.0)


def pairwise_auc(
    df: DataFrame, group_cols: Sequence[str], score_col: str, positive: Column
) -> DataFrame:
    """Exact ROC area per group: the share of (positive, negative) pairs where
    the positive scores higher, a tie counting one half.

    Scores are reduced to distinct values per group with positive and negative
    counts, then prefix sums give the negatives below every score. Returns
    ``n_pos``, ``n_neg`` and ``auc`` (null when either class is absent).
    """
    counts = df.groupBy(*group_cols, score_col).agg(
        F.sum(F.when(positive, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(positive, 0).otherwise(1)).cast("long").alias("_neg"),
    )
    stats = prefix_sums(counts, group_cols, [F.col(score_col)], {"_n": F.col("_neg")})
    per_group = stats.groupBy(*group_cols).agg(
        F.sum("_pos").alias("n_pos"),
        F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_n_before") + F.col("_neg") / 2.0)).alias("_num"),
    )
    return per_group.select(
        *group_cols,
        "n_pos",
        "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_num") / (F.col("n_pos") * F.col("n_neg")))
        .alias("auc"),
    )


def seeded_draw(seed: int, *cols: str | Column) -> Column:
    """A reproducible random order key from a seed and identifying columns.

    Depends only on the seed and the values, never on row order or
    partitioning.
    """
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
