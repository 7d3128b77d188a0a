"""Attention-based multiple-instance scoring of feature bags.

A bag is all patches of one slide. The model is small and fixed in size (a
projection, a gated attention network with one or more branches and linear
heads), so its weights are size-checked and shipped to executors with the
task closure. Patch features never leave the executors:

* repeated rows of a patch are found by their position, so that features are
  scored where they lie (``distinct_patches``);
* projection and attention run on Arrow batches with NumPy (``score_patches``);
* the softmax-weighted pooling is computed as mergeable partial states
  (running maximum, sum of exponentials, weighted sum) per task, in the same
  pass that scores the patches, and only those partials and the narrow scores
  are shuffled (``score_bags``);
* slide heads run on the pooled rows (``predict_bags``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.linalg import list_to_matrix, matrix_to_list, relu, sigmoid, softmax_rows
from tessera.session import store_step
from tessera.sources.tables import ORDER_COLS

# Upper bound on model values brought to the Spark driver and shipped to tasks.
MAX_MODEL_VALUES = 20_000_000
# Target number of patches per bucket when laying out bags.
BUCKET_ROWS = 100_000


@dataclass
class MilModel:
    """Weights of one trained model (one run and fold) as NumPy arrays."""

    tensors: dict[str, np.ndarray] = field(default_factory=dict)

    def has(self, name: str) -> bool:
        return name in self.tensors

    @property
    def in_dim(self) -> int:
        return self.tensors["proj.w"].shape[1]

    @property
    def hidden_dim(self) -> int:
        return self.tensors["proj.w"].shape[0]

    @property
    def n_branches(self) -> int:
        return self.tensors["attn_c.w"].shape[0] if self.has("attn_c.w") else 0

    @property
    def n_classes(self) -> int:
        if self.has("head.w"):
            return self.tensors["head.w"].shape[0]
        return len([n for n in self.tensors if n.startswith("head.") and n.endswith(".w")])

    @property
    def multi_branch(self) -> bool:
        return not self.has("head.w")

    def linear(self, name: str, x: np.ndarray) -> np.ndarray:
        """x · Wᵀ + b for weights stored row-major with shape [out, in]."""
        return x @ self.tensors[f"{name}.w"].T + self.tensors[f"{name}.b"]

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return relu(self.linear("proj", x))

    def attention(self, h: np.ndarray) -> np.ndarray:
        """Raw (pre-softmax) attention, one column per branch; gated when a gate exists."""
        g = np.tanh(self.linear("attn_a", h))
        if self.has("attn_b.w"):
            g = g * sigmoid(self.linear("attn_b", h))
        return self.linear("attn_c", g)

    def bag_logits(self, pooled: np.ndarray) -> np.ndarray:
        """Class logits from pooled embeddings of shape (bags, branches, hidden)."""
        if not self.multi_branch:
            return self.linear("head", pooled[:, 0, :])
        cols = [self.linear(f"head.{c}", pooled[:, c, :])[:, 0] for c in range(self.n_classes)]
        return np.stack(cols, axis=1)

    def instance_logits(self, h: np.ndarray) -> np.ndarray:
        """Per-patch class logits from the slide heads (max-instance models)."""
        if not self.multi_branch:
            return self.linear("head", h)
        return np.stack([self.linear(f"head.{c}", h)[:, 0] for c in range(self.n_classes)], axis=1)

    def pseudo_label_logits(self, h: np.ndarray, cls: int) -> np.ndarray:
        return self.linear(f"inst.{cls}", h)


def load_models(weights: DataFrame, run_id: str, folds=None) -> dict[int, MilModel]:
    """Collect the weights of one run (all folds, or the given ones) to the driver.

    The number of values is checked against ``MAX_MODEL_VALUES`` first; rows
    repeated for the same (run, fold, name) are copies and are read once.
    """
    w = weights.filter(F.col("run_id") == run_id)
    if folds is not None:
        w = w.filter(F.col("fold").isin(list(folds)))
    w = w.dropDuplicates(["run_id", "fold", "name"]).select("fold", "name", "shape", "values")
    total = w.agg(F.sum(F.size("values"))).first()[0] or 0
    if total > MAX_MODEL_VALUES:
        raise ValueError(f"model of {total} values exceeds the broadcast bound {MAX_MODEL_VALUES}")
    models: dict[int, MilModel] = {}
    for row in w.collect():
        arr = np.asarray(row["values"], dtype=np.float64)
        shape = list(row["shape"])
        if int(np.prod(shape)) != arr.size:
            raise ValueError(f"tensor {row['name']} of fold {row['fold']} has shape {shape} but {arr.size} values")
        models.setdefault(int(row["fold"]), MilModel()).tensors[row["name"]] = arr.reshape(shape)
    if not models:
        raise ValueError(f"no weights for run {run_id}")
    return models


def distinct_patches(features: DataFrame) -> DataFrame:
    """One row per ``patch_id`` without moving the features.

    ``features`` carries the table-order columns of ``read_ordered``, which are dropped. Only ids and positions are compared; the
    positions of the surplus rows, usually few, are then left out of the scan.
    """
    places = features.select("patch_id", F.struct(*ORDER_COLS).alias("at"))
    first = places.groupBy("patch_id").agg(F.min("at").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    surplus = places.join(first, "patch_id").filter("at <> first").select("at.*")
    return features.join(surplus, list(ORDER_COLS), "left_anti").drop(*ORDER_COLS)


def layout_bags(features: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Distinct patches laid out by slide in hash buckets of about ``bucket_rows`` patches.

    A slide gets ceil(n / bucket_rows) buckets and a patch goes to bucket
    hash(patch_id) mod that number, so repeated rows of a patch land together
    and are dropped locally, and a slide with millions of patches is spread
    over many tasks instead of one. Adds ``bucket``.
    """
    sizes = features.groupBy("slide_id").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(bucket_rows))).cast("int").alias("_nb")
    )
    keyed = features.join(sizes, "slide_id").withColumn(
        "bucket", F.pmod(F.xxhash64("patch_id"), F.col("_nb")).cast("int")
    )
    laid = keyed.drop("_nb").repartition("slide_id", "bucket")
    return laid.dropDuplicates(["slide_id", "bucket", "patch_id"])


def _score_schema(with_hidden: bool, with_instance: bool) -> T.StructType:
    fields = [
        T.StructField("fold", T.IntegerType(), False),
        T.StructField("patch_id", T.LongType(), True),
        T.StructField("slide_id", T.StringType(), True),
        T.StructField("x", T.IntegerType(), True),
        T.StructField("y", T.IntegerType(), True),
        T.StructField("a", T.ArrayType(T.DoubleType()), True),
    ]
    if with_hidden:
        fields.append(T.StructField("h", T.ArrayType(T.DoubleType()), True))
    if with_instance:
        fields.append(T.StructField("logits", T.ArrayType(T.DoubleType()), True))
    return T.StructType(fields)


def score_patches(
    patches: DataFrame,
    models: dict[int, MilModel],
    with_hidden: bool = True,
    with_instance: bool = False,
) -> DataFrame:
    """Per patch and fold: raw attention ``a`` (one value per branch), optionally
    the projection ``h`` and the per-patch head ``logits``.

    Runs as one Arrow-batched NumPy stage; no shuffle.
    """
    folds = sorted(models)
    attention = all(models[f].has("attn_c.w") for f in folds)
    schema = _score_schema(with_hidden, with_instance)
    cols = patches.select("patch_id", "slide_id", "x", "y", "features")

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            for fold in folds:
                model = models[fold]
                x = list_to_matrix(batch.column("features"), model.in_dim)
                h = model.hidden(x)
                a = model.attention(h) if attention else np.zeros((len(h), 0))
                arrays = [
                    pa.array(np.full(batch.num_rows, fold, dtype=np.int32)),
                    batch.column("patch_id"),
                    batch.column("slide_id"),
                    batch.column("x"),
                    batch.column("y"),
                    matrix_to_list(a),
                ]
                if with_hidden:
                    arrays.append(matrix_to_list(h))
                if with_instance:
                    arrays.append(matrix_to_list(model.instance_logits(h)))
                yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema([
                    pa.field(f.name, _arrow_type(f.dataType), f.nullable) for f in schema.fields
                ]))

    return cols.mapInArrow(run, schema)


def _arrow_type(dt):
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    raise TypeError(dt)


# Rows of patches (``a``) and, with a ``branch``, of partial softmax states (``n``, ``m``, ``s``, ``v``).
_BAG_SCHEMA = T.StructType([
    T.StructField("fold", T.IntegerType()),
    T.StructField("slide_id", T.StringType()),
    T.StructField("patch_id", T.LongType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("a", T.ArrayType(T.DoubleType())),
    T.StructField("branch", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("s", T.DoubleType()),
    T.StructField("v", T.ArrayType(T.DoubleType())),
])


def _add_states(state: dict, fold: int, codes: np.ndarray, slides, a: np.ndarray, h: np.ndarray) -> None:
    """Merge the patches of a batch into the running softmax state of their slides."""
    order = np.argsort(codes, kind="stable")
    starts = np.searchsorted(codes[order], np.arange(len(slides) + 1))
    for slide, start, end in zip(slides, starts, starts[1:]):
        rows = order[start:end]
        ag = a[rows]
        mx = ag.max(axis=0)
        e = np.exp(ag - mx)
        s, v = e.sum(axis=0), e.T @ h[rows]
        if (fold, slide) in state:
            n0, m0, s0, v0 = state[fold, slide]
            m1 = np.maximum(m0, mx)
            c0, c1 = np.exp(m0 - m1), np.exp(mx - m1)
            state[fold, slide] = (n0 + len(rows), m1, s0 * c0 + s * c1, v0 * c0[:, None] + v * c1[:, None])
        else:
            state[fold, slide] = (len(rows), mx, s, v)


def score_bags(patches: DataFrame, models: dict[int, MilModel], with_scores: bool = True) -> tuple[DataFrame | None, DataFrame]:
    """Attention per patch and pooled embeddings per slide from one pass over distinct patches.

    Returns the scores (``fold, slide_id, patch_id, x, y, a``; stored, so that nothing is scored twice) and, per fold, slide and
    branch, ``n_patches, a_max, a_sumexp, m`` with ``m = Σ softmax(a)·h``; a patch's weight is ``exp(a − a_max) / a_sumexp``.
    Without ``with_scores`` only the second is made.
    """
    schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in _BAG_SCHEMA.fields])

    def run(batches):
        state: dict[tuple, tuple] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            codes, slides = pd.factorize(np.asarray(batch.column("slide_id").to_pylist(), dtype=object))
            for fold in sorted(models):
                model = models[fold]
                h = model.hidden(list_to_matrix(batch.column("features"), model.in_dim))
                a = model.attention(h)
                _add_states(state, fold, codes, slides, a, h)
                if with_scores:
                    known = {c: batch.column(c) for c in ("slide_id", "patch_id", "x", "y")}
                    known |= {"fold": pa.array(np.full(batch.num_rows, fold, dtype=np.int32)), "a": matrix_to_list(a)}
                    yield pa.RecordBatch.from_arrays(
                        [known[f.name] if f.name in known else pa.nulls(batch.num_rows, f.type) for f in schema], schema=schema
                    )
        rows = [
            {"fold": fold, "slide_id": slide, "branch": b, "n": n, "m": m[b], "s": s[b], "v": v[b]}
            for (fold, slide), (n, m, s, v) in state.items() for b in range(len(m))
        ]
        for start in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_pylist(rows[start : start + 10_000], schema=schema)

    found = patches.select("patch_id", "slide_id", "x", "y", "features").mapInArrow(run, _BAG_SCHEMA)
    if not with_scores:
        return None, merge_pool_partials(found.select("fold", "slide_id", "branch", "n", "m", "s", "v"))
    found = store_step(found, "scored_bags")
    scores = found.filter("branch is null").select("fold", "slide_id", "patch_id", "x", "y", "a")
    return scores, merge_pool_partials(found.filter("branch is not null").select("fold", "slide_id", "branch", "n", "m", "s", "v"))


def merge_pool_partials(partials: DataFrame) -> DataFrame:
    """Merge partial softmax states (n, m = running max, s = Σexp(a − m), v = Σexp(a − m)·h)
    per (fold, slide, branch) into the pooled embedding."""
    keys = ["fold", "slide_id", "branch"]
    w = Window.partitionBy(*keys)
    scaled = partials.withColumn("_top", F.max("m").over(w)).withColumn("_c", F.exp(F.col("m") - F.col("_top")))
    # One chain: vector elements are exploded and the scalar sums ride on element 0,
    # so the partials are computed once.
    parts = scaled.select(*keys, "_top", "_c", "n", "s", F.posexplode("v").alias("j", "vj"))
    first = F.col("j") == 0
    per_j = parts.groupBy(*keys, "j").agg(
        F.sum(F.col("vj") * F.col("_c")).alias("vj"),
        F.sum(F.when(first, F.col("s") * F.col("_c"))).alias("_s"),
        F.sum(F.when(first, F.col("n"))).alias("_n"),
        F.max("_top").alias("_top"),
    )
    pooled = per_j.groupBy(*keys).agg(
        F.sum("_n").alias("n_patches"),
        F.max("_top").alias("a_max"),
        F.sum("_s").alias("a_sumexp"),
        F.array_sort(F.collect_list(F.struct("j", "vj"))).alias("_v"),
    )
    return pooled.select(
        *keys,
        "n_patches",
        "a_max",
        "a_sumexp",
        F.transform("_v", lambda e: e["vj"] / F.col("a_sumexp")).alias("m"),
    )


def attention_weights(scored: DataFrame, pooled: DataFrame) -> DataFrame:
    """Per (fold, patch, branch): softmax weight of the patch inside its slide."""
    per_branch = scored.select(
        "fold", "patch_id", "slide_id", "x", "y", F.posexplode("a").alias("branch", "score")
    )
    stats = pooled.select("fold", "slide_id", "branch", "a_max", "a_sumexp")
    joined = per_branch.join(stats, ["fold", "slide_id", "branch"])
    return joined.withColumn("weight", F.exp(F.col("score") - F.col("a_max")) / F.col("a_sumexp"))


_PRED_SCHEMA = T.StructType([
    T.StructField("fold", T.IntegerType()),
    T.StructField("slide_id", T.StringType()),
    T.StructField("n_patches", T.LongType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
    T.StructField("probs", T.ArrayType(T.DoubleType())),
    T.StructField("y_hat", T.IntegerType()),
])


def predict_bags(pooled: DataFrame, models: dict[int, MilModel]) -> DataFrame:
    """Slide logits, probabilities and predicted class (argmax, ties to the smaller class)."""
    bags = pooled.groupBy("fold", "slide_id").agg(
        F.max("n_patches").alias("n_patches"),
        F.array_sort(F.collect_list(F.struct("branch", "m"))).alias("_m"),
    )

    def run(frames):
        for pdf in frames:
            if pdf.empty:
                continue
            out = []
            for fold, grp in pdf.groupby("fold"):
                model = models[int(fold)]
                pooled_arr = np.stack([np.stack([np.asarray(b["m"]) for b in bag]) for bag in grp["_m"]])
                logits = model.bag_logits(pooled_arr)
                probs = softmax_rows(logits)
                out.append(pd.DataFrame({
                    "fold": grp["fold"].astype("int32").values,
                    "slide_id": grp["slide_id"].values,
                    "n_patches": grp["n_patches"].astype("int64").values,
                    "logits": list(logits),
                    "probs": list(probs),
                    "y_hat": probs.argmax(axis=1).astype("int32"),
                }))
            yield pd.concat(out, ignore_index=True)

    return bags.mapInPandas(run, _PRED_SCHEMA)


def instance_scores(patches: DataFrame, models: dict[int, MilModel]) -> DataFrame:
    """Per patch: class logits and probabilities from the slide heads applied to
    each patch (max-instance models)."""
    scored = score_patches(patches, models, with_hidden=False, with_instance=True)
    return scored.withColumn(
        "probs",
        F.transform(
            "logits",
            lambda z: F.exp(z - F.array_max("logits"))
            / F.aggregate("logits", F.lit(0.0), lambda acc, u: acc + F.exp(u - F.array_max("logits"))),
        ),
    )
