"""Training-log cleaning and early-stopping replay.

A log has one row per (run, fold, epoch, split) and logging time; runs that
were stopped and restarted log epochs again later, and the latest entry wins.
Per (run, fold) the log is bounded by the number of epochs, so windows
partitioned by run and fold stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PATIENCE = 20
STOP_EPOCH = 50
_VALUES = ["bag_loss", "inst_loss", "error", "auc"]


def latest_entries(log: DataFrame) -> DataFrame:
    """Per (run, fold, split, epoch) the row with the latest ``logged_at``."""
    keys = ["run_id", "fold", "split", "epoch"]
    agg = log.groupBy(*keys).agg(F.max_by(F.struct(*_VALUES), F.col("logged_at")).alias("_v"))
    return agg.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in _VALUES])


def replay_early_stopping(curves: DataFrame, patience: int = PATIENCE, stop_epoch: int = STOP_EPOCH) -> DataFrame:
    """Best validation epoch and stopping epoch per run and fold.

    Validation epochs with a loss are taken in order. An epoch improves when
    its loss is at most the lowest earlier loss (ties improve; the first epoch
    improves). Training stops at the first epoch whose count of consecutive
    non-improving epochs reaches ``patience`` with epoch > ``stop_epoch``;
    ``best_epoch`` is the last improving epoch up to there.
    """
    val = curves.filter((F.col("split") == "val") & F.col("bag_loss").isNotNull()).select(
        "run_id", "fold", "epoch", "bag_loss"
    )
    by_epoch = Window.partitionBy("run_id", "fold").orderBy("epoch")
    earlier = by_epoch.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_epoch.rowsBetween(Window.unboundedPreceding, 0)
    steps = val.withColumn("_i", F.row_number().over(by_epoch)).withColumn("_prev_min", F.min("bag_loss").over(earlier))
    steps = steps.withColumn(
        "_improves", F.col("_prev_min").isNull() | (F.col("bag_loss") <= F.col("_prev_min"))
    )
    steps = steps.withColumn("_last_i", F.max(F.when(F.col("_improves"), F.col("_i"))).over(upto))
    steps = steps.withColumn("_counter", F.col("_i") - F.col("_last_i"))
    stop_flag = (F.col("_counter") >= patience) & (F.col("epoch") > stop_epoch)
    per_fold = steps.groupBy("run_id", "fold").agg(
        F.min(F.when(stop_flag, F.col("_i"))).alias("_stop_i"),
        F.collect_list(F.struct("_i", "epoch", "bag_loss", "_improves")).alias("_rows"),
        F.count(F.lit(1)).alias("_n"),
    )
    limit = F.coalesce(F.col("_stop_i"), F.col("_n"))
    used = F.filter("_rows", lambda r: r["_i"] <= limit)
    best = F.array_max(F.transform(F.filter(used, lambda r: r["_improves"]), lambda r: F.struct(r["_i"], r["epoch"], r["bag_loss"])))
    stop = F.filter("_rows", lambda r: r["_i"] == F.col("_stop_i"))
    return per_fold.select(
        "run_id",
        "fold",
        best["epoch"].cast("int").alias("best_epoch"),
        best["bag_loss"].alias("best_loss"),
        F.when(F.col("_stop_i").isNotNull(), stop[0]["epoch"]).cast("int").alias("stop_epoch"),
        limit.cast("int").alias("n_epochs"),
    )
