"""Results that must not depend on how much data there is or how it is partitioned."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions.ranking import average_ranks, pairwise_auc
from tessera.operators.components import min_label_components

ROWS = 400_000


@pytest.fixture(params=["true", "false"], ids=["adaptive", "static"])
def adaptive(spark, request):
    spark.conf.set("spark.sql.adaptive.enabled", request.param)
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _scores(spark):
    """A third of all rows in group 0, the rest over 40 groups; scores with ties."""
    df = spark.range(0, ROWS, 1, 16).select(
        "id",
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 40 + 1).alias("g"),
        (F.xxhash64("id") % 50_000).cast("double").alias("score"),
        (F.xxhash64("id", F.lit(7)) % 3 == 0).alias("pos"),
    )
    return df, df.toPandas()


def test_ranks_and_areas_are_exact_on_many_rows(spark, adaptive):
    df, pdf = _scores(spark)
    got = average_ranks(df, ["g"], "score").select("id", "avg_rank").toPandas().set_index("id").avg_rank
    want = pdf.set_index("id").groupby("g").score.rank()
    assert len(got) == ROWS
    assert np.array_equal(got.reindex(want.index).values, want.values)

    areas = {r.g: r.auc for r in pairwise_auc(df, ["g"], "score", F.col("pos")).collect()}
    pdf["rank"] = pdf.groupby("g").score.rank()
    for g, grp in pdf.groupby("g"):
        p = int(grp.pos.sum())
        u = grp["rank"][grp.pos].sum() - p * (p + 1) / 2
        assert areas[g] == pytest.approx(u / (p * (len(grp) - p)), abs=1e-12)


def test_long_chains_get_one_label(spark):
    rng = np.random.default_rng(3)
    chains = {"a": rng.permutation(1000), "b": np.arange(1500)}
    edges = pd.concat([pd.DataFrame({"slide_id": k, "a": v[:-1], "b": v[1:]}) for k, v in chains.items()])
    vertices = pd.concat([pd.DataFrame({"slide_id": k, "v": v}) for k, v in chains.items()])
    out = min_label_components(spark.createDataFrame(vertices), spark.createDataFrame(edges)).toPandas()
    assert len(out) == 2500
    assert (out.label == 0).all()
