"""Laws of the seeded draws and hand-worked metric cases."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import load
from tessera.functions.ranking import average_ranks, pairwise_auc
from tessera.operators import training_log
from tessera.plans import cohort, metrics, splits


def test_stratified_splits_meet_quotas(spark, tables):
    got = splits.stratified_splits(spark, tables)
    quotas = {r.label: r for r in splits.split_quotas(spark, tables).collect()}
    counts = got.groupBy("fold", "label", "split").count().collect()
    for r in counts:
        q = quotas[r.label]
        expected = {"val": q.val, "test": q.test, "train": q.train}[r.split]
        assert r["count"] == expected
    per_fold = got.groupBy("fold").agg(F.count("*").alias("n"), F.count_distinct("case_id").alias("d")).collect()
    assert len(per_fold) == 10
    assert all(r.n == r.d for r in per_fold)
    again = splits.stratified_splits(spark, tables)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, again.collect()))


def test_fixed_test_set_is_shared(spark, small):
    got = splits.splits_with_fixed_test(spark, small)
    tests = got.filter("split = 'test'").groupBy("case_id").agg(F.count_distinct("fold").alias("k")).collect()
    assert tests and all(r.k == 10 for r in tests)
    both = got.groupBy("fold", "case_id").agg(F.count_distinct("split").alias("k")).filter("k > 1").count()
    assert both == 0


def test_cap_slides_per_case(spark, odd):
    got = cohort.cap_slides_per_case(spark, odd)
    pairs = load(odd, "cohort")[["case_id", "slide_id"]].drop_duplicates()
    sizes = pairs.groupby("case_id").size()
    kept = got.toPandas().groupby("case_id").size()
    for case, n in sizes.items():
        assert kept.get(case, 0) == min(2, n)


def test_epoch_sample_is_balanced(spark, small):
    got = splits.epoch_sample(spark, small).toPandas()
    n = len(got)
    weights = splits.class_weights(spark, small).toPandas()
    assert n == len(weights)
    assert sorted(got["draw"]) == list(range(n))
    shares = got.groupby("label").size() / n
    k = weights["label"].nunique()
    bound = 4 * math.sqrt(2 / (9 * n)) + 1 / n
    assert all(abs(s - 1 / k) <= bound for s in shares)


def test_create_splits_cohort(spark, small):
    got = splits.create_splits_cohort(spark, small)
    per_case = got.groupBy("fold", "case_id").agg(F.count_distinct("split").alias("k"))
    assert per_case.filter("k > 1").count() == 0


def test_rank_helpers_handle_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [("a", 10.0), ("a", 20.0), ("a", 20.0), ("a", 40.0), (None, 1.0), (None, 1.0)], "g string, v double"
    )
    got = sorted(((r.g or ""), r.v, r.avg_rank) for r in average_ranks(df, ["g"], "v").collect())
    assert [x[2] for x in got if x[0] == "a"] == [1.0, 2.5, 2.5, 4.0]
    assert [x[2] for x in got if x[0] == ""] == [1.5, 1.5]


def test_pairwise_auc_hand_worked(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, s double").withColumn("g", F.lit(1))
    got = pairwise_auc(df, ["g"], "s", F.col("y") == 1).collect()[0]
    assert got.auc == pytest.approx(0.875)
    one = spark.createDataFrame([(1, 0.3)], "y int, s double").withColumn("g", F.lit(1))
    assert pairwise_auc(one, ["g"], "s", F.col("y") == 1).collect()[0].auc is None


def _log(spark, losses):
    # A made-up training log for the test: one validation entry per epoch.
    t = datetime(2025, 1, 1)
    rows = [("r", 0, e, "val", float(v), None, 0.1, 0.5, t) for e, v in enumerate(losses)]
    schema = "run_id string, fold int, epoch int, split string, bag_loss double, inst_loss double, error double, auc double, logged_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_early_stopping_hand_worked(spark):
    rising = training_log.replay_early_stopping(_log(spark, range(100))).collect()[0]
    assert (rising.best_epoch, rising.stop_epoch) == (0, 51)
    flat = training_log.replay_early_stopping(_log(spark, [1.0] * 100)).collect()[0]
    assert flat.stop_epoch is None and flat.best_epoch == 99 and flat.n_epochs == 100


def test_latest_entry_wins(spark):
    # Made-up log rows for the test: the same epoch logged twice after a restart.
    early, late = datetime(2025, 1, 1), datetime(2025, 2, 1)
    rows = [("r", 0, 3, "val", 1.0, None, 0.2, 0.5, early), ("r", 0, 3, "val", 0.5, None, 0.1, 0.6, late)]
    schema = "run_id string, fold int, epoch int, split string, bag_loss double, inst_loss double, error double, auc double, logged_at timestamp"
    got = training_log.latest_entries(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 1 and got[0].bag_loss == 0.5


def test_bag_loss_against_numpy(spark, small):
    got = {(r.run_id, r.fold, r.slide_id): r for r in metrics.bag_loss(spark, small).collect()}
    p = load(small, "slide_predictions").drop_duplicates(["run_id", "fold", "slide_id"])
    for _, r in p.iterrows():
        probs = np.asarray(r.probs, dtype=float)
        with np.errstate(divide="ignore"):
            s = np.log(probs)
        y = int(r.y)
        ce = -s[y]
        margins = np.array([(0.0 if j == y else 1.0 + s[j] - s[y]) for j in range(len(s))])
        svm = math.inf if math.isinf(ce) else float(np.log(np.exp(margins).sum()))
        g = got[(r.run_id, r.fold, r.slide_id)]
        assert g.ce == pytest.approx(ce)
        assert g.svm == pytest.approx(svm)


def test_fold_summary_against_numpy(spark, small):
    got = {(r.run_id, r.fold): r for r in metrics.fold_summary(spark, small).collect()}
    p = load(small, "slide_predictions")

    def auc(pos, neg):
        if len(pos) == 0 or len(neg) == 0:
            return None
        return np.mean([(a > b) + 0.5 * (a == b) for a in pos for b in neg])

    for (run, fold), grp in p.groupby(["run_id", "fold"]):
        for split in ("val", "test"):
            g = grp[grp.split == split]
            row = got[(run, fold)]
            if g.empty:
                assert row[f"{split}_auc"] is None
                continue
            probs = np.stack(g.probs.map(np.asarray))
            c = probs.shape[1]
            classes = [1] if c == 2 else range(c)
            vals = [auc(probs[g.y.values == k, k], probs[g.y.values != k, k]) for k in classes]
            vals = [v for v in vals if v is not None]
            exp = np.mean(vals) if vals else None
            if exp is None:
                assert row[f"{split}_auc"] is None
            else:
                assert row[f"{split}_auc"] == pytest.approx(exp)
            assert row[f"{split}_acc"] == pytest.approx((g.y == g.y_hat).mean())


def _replay(losses):
    best = best_loss = stop = low = None
    counter = used = 0
    for epoch, loss in losses:
        used += 1
        if low is None or loss <= low:
            low, best, best_loss, counter = loss, epoch, loss, 0
        else:
            counter += 1
        if counter >= 20 and epoch > 50:
            stop = epoch
            break
    return best, best_loss, stop, used


def test_early_stopping_and_best_config_against_pandas(spark, tables):
    log = load(tables, "epoch_log").sort_values("logged_at")
    latest = log.groupby(["run_id", "fold", "split", "epoch"]).tail(1)
    val = latest[(latest.split == "val") & latest.bag_loss.notna()].sort_values("epoch")
    got = {(r.run_id, r.fold): r for r in metrics.early_stopping(spark, tables).collect()}
    expected = {}
    for (run, fold), g in val.groupby(["run_id", "fold"]):
        best, best_loss, stop, used = _replay(list(zip(g.epoch, g.bag_loss)))
        r = got[(run, fold)]
        assert (r.best_epoch, r.stop_epoch, r.n_epochs) == (best, stop, used)
        assert r.best_loss == pytest.approx(best_loss)
        auc = latest[(latest.run_id == run) & (latest.fold == fold) & (latest.split == "val") & (latest.epoch == best)].auc
        expected.setdefault(run, []).append((best_loss, auc.iloc[0] if len(auc) else None))
    ranked = {r.run_id: r for r in metrics.select_best_config(spark, tables).collect()}
    for run, rows in expected.items():
        assert ranked[run].n_folds == len(rows)
        assert ranked[run].mean_best_loss == pytest.approx(np.mean([b for b, _ in rows]))
        aucs = [a for _, a in rows if a is not None and not np.isnan(a)]
        if aucs:
            assert ranked[run].mean_val_auc == pytest.approx(np.mean(aucs))
    order = sorted(ranked.values(), key=lambda r: (r.mean_best_loss, r.run_id))
    assert [r["rank"] for r in order] == list(range(1, len(order) + 1))


def test_wide_layout_reads_back(spark, tables):
    wide = splits.splits_wide(spark, tables)
    back = splits.wide_to_membership(wide, ["val", "test"])
    preds = load(tables, "slide_predictions").drop_duplicates(["run_id", "fold", "slide_id"])
    expected = sorted(map(tuple, preds[["run_id", "fold", "split", "slide_id"]].values.tolist()))
    assert sorted(map(tuple, back.collect())) == expected


def test_epoch_orders_are_permutations(spark, small):
    slides = splits.labelled_slides(spark, small).select("slide_id")
    ids = sorted(r.slide_id for r in slides.collect())
    seq = splits.epoch_order(slides, "sequential").orderBy("position").collect()
    assert [r.slide_id for r in seq] == ids
    a = [r.slide_id for r in splits.epoch_order(slides, "shuffled", epoch=0).orderBy("position").collect()]
    b = [r.slide_id for r in splits.epoch_order(slides, "shuffled", epoch=1).orderBy("position").collect()]
    assert sorted(a) == ids and sorted(b) == ids and a != b
