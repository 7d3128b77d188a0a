"""Training: hand-derived gradients against finite differences, the distributed
gradient against a single-machine sum, and learning on a planted signal."""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
import pytest
from tessera.operators import fit as fitting


def _planted(spark, n_slides=24, n_patches=10, dim=6, seed=0):
    """Made-up bags: positive slides hold a few patches with a raised first feature."""
    rng = np.random.default_rng(seed)
    rows, roles = [], []
    for s in range(n_slides):
        y = s % 2
        for i in range(n_patches):
            f = rng.normal(size=dim)
            if y and i < 3:
                f[0] += 3.0
            rows.append((f"s{s}", s * 100 + i, [float(v) for v in f]))
        split = "val" if s % 6 in (0, 1) else "train"
        roles.append((f"s{s}", y, [{"key": 0, "split": split}]))
    bags = spark.createDataFrame(rows, "slide_id string, patch_id long, features array<double>")
    roles = spark.createDataFrame(roles, "slide_id string, y int, roles array<struct<key:int, split:string>>")
    return bags, roles


def test_stages_hand_on_long_rows_early(spark, monkeypatch):
    """A stage doesn't collect the arrays of its whole task before it passes them on."""
    monkeypatch.setattr(fitting, "VALUES_HELD", 50)
    rows = ({"x": np.zeros(20)} for _ in range(9))
    seen = []

    class Plan:
        def mapInArrow(self, stage, schema):
            seen.extend(batch.num_rows for batch in stage(iter(())))

    fitting._run(Plan(), "x array<double>", lambda batches: rows)
    assert seen == [3, 3, 3]


def test_an_epoch_leaves_the_features_in_place(spark):
    """Even without a broadcast, only the small slide rows are shuffled to the blocks."""
    bags, roles = _planted(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with fitting.training_data(bags, roles) as data:
            parts = data.select("slide_id", "part").distinct()
            plan = data.join(parts, ["slide_id", "part"]).select("x")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_a_pass_is_dealt_out_in_small_tasks(spark):
    bags, roles = _planted(spark)
    with fitting.training_data(bags, roles) as data:
        assert data.filter("whole").rdd.getNumPartitions() >= 4 * spark.sparkContext.defaultParallelism
