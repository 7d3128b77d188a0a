"""Spark orchestration of multiple-instance model training (see ``training``).

Models are keyed by an integer ``key`` (a fold, or a configuration × fold in a grid search). Patches are packed
into blocks, so what belongs to a slide (its label, its ``roles``, its share of the gradient) is sent once per block and
never per patch. The blocks are stored in buckets: each epoch joins small slide rows to them, and the features stay where they are.

One epoch is one full-batch step for every active key. A block that holds a whole slide gives the slide's losses and gradients in
one pass. For slides of several blocks, the pass makes mergeable softmax states, a stage with one row per model and slide gives
the losses and what they send back, and a second pass over these blocks sums the gradients.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tessera.functions.linalg import softmax_rows
from tessera.functions.ranking import pairwise_auc
from tessera.operators import training as tr
from tessera.operators.mil import MAX_MODEL_VALUES
from tessera.session import job_folder, store_step

# Gradients are summed in pieces of this many values, so that no task gets the whole vectors of all others.
PIECE = 1024
# Feature values in a block of patches.
BLOCK_VALUES = 500_000
# Hidden values that are worked on at once, so that they stay in a processor's cache.
VALUES_AT_ONCE = 100_000
# Lets Spark read the buckets of a table as plain files.
BUCKETS_JOINED = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
# Array values that a stage holds before it hands on its rows.
VALUES_HELD = 1_000_000

STATES = (
    "fold int, slide_id string, y int, split string, n bigint, m array<double>, s array<double>, v array<double>, "
    "ids array<bigint>, scores array<double>, h array<double>"
)
SLIDES = (
    "fold int, slide_id string, y int, split string, bag_loss double, inst_loss double, probs array<double>, G array<double>, "
    "c array<double>, a_max array<double>, a_sumexp array<double>, dh_ids array<bigint>, dh array<double>, vec array<double>"
)
GRADIENTS = "fold int, piece int, vec array<double>"
BEST_PATCHES = "fold int, slide_id string, y int, split string, score double, patch_id bigint, x array<double>"


@dataclass
class FitResult:
    params: dict[int, dict[str, np.ndarray]]
    history: list[dict] = field(default_factory=list)
    best_epoch: dict[int, int] = field(default_factory=dict)


def _run(df: DataFrame, schema: str, stage: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]) -> DataFrame:
    """Apply a stage that turns Arrow batches into rows. Rows are handed on when there are 10,000 or when their arrays get long."""
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def batches(found):
        rows, held = [], 0
        for row in stage(found):
            rows.append(row)
            held += sum(v.size for v in row.values() if isinstance(v, np.ndarray))
            if len(rows) == 10_000 or held >= VALUES_HELD:
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return df.mapInArrow(batches, schema)


def pack_bags(bags: DataFrame) -> DataFrame:
    """Patches (``slide_id``, ``patch_id``, ``features``) as blocks: ``slide_id``, ``part``, ``patch_ids`` and ``x``, their features
    end to end. A block holds patches of one slide, up to ``BLOCK_VALUES`` features; it never gathers a larger slide."""
    kind = bags.schema["features"].dataType.simpleString()

    def block(slide, part, pieces):
        ids, features = ([piece.column(c) for piece in pieces] for c in ("patch_id", "features"))
        return {
            "slide_id": slide, "part": part, "patch_ids": np.concatenate([c.to_numpy() for c in ids]),
            "x": np.concatenate([c.flatten().to_numpy() for c in features]),
        }

    def stage(batches):
        part, held, slide, room = TaskContext.get().partitionId() << 32, [], None, 0
        for batch in batches:
            slides = batch.column("slide_id").to_numpy(zero_copy_only=False)
            starts = [0, *(np.flatnonzero(slides[1:] != slides[:-1]) + 1).tolist(), len(slides)]
            for start, end in zip(starts, starts[1:]):
                while start < end:
                    if held and (slides[start] != slide or not room):
                        yield block(slide, part, held)
                        held, part = [], part + 1
                    if not held:
                        slide, room = slides[start], max(1, BLOCK_VALUES // max(1, len(batch.column("features")[start])))
                    taken = min(room, end - start)
                    held.append(batch.slice(start, taken))
                    start, room = start + taken, room - taken
        if held:
            yield block(slide, part, held)

    ordered = bags.select("slide_id", "patch_id", "features").sortWithinPartitions("slide_id", "patch_id")
    return _run(ordered, f"slide_id string, part bigint, patch_ids array<bigint>, x {kind}", stage)


@contextmanager
def training_data(bags: DataFrame, roles: DataFrame) -> Iterator[DataFrame]:
    """Blocks of the slides in ``roles`` (``slide_id``, ``y``, ``roles array<struct<key int, split string>>``), stored in buckets
    by slide and part, so that joins on both leave them in place. Blocks with all patches of their slide are marked ``whole`` and
    stored apart. The table's name ends with the training, its files stay."""
    spark = bags.sparkSession
    name = f"bag_blocks_{uuid.uuid4().hex}"
    # Several for each core, so that a pass over them can be dealt out evenly.
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    slides = roles.join(bags.groupBy("slide_id").agg(F.count("*").alias("n")), "slide_id")
    blocks = pack_bags(bags).join(slides, "slide_id").withColumn("whole", F.size("patch_ids") == F.col("n")).drop("n")
    blocks.repartition(buckets, "slide_id", "part").write.partitionBy("whole").bucketBy(buckets, "slide_id", "part").option(
        "path", job_folder(spark, "bag_blocks")
    ).saveAsTable(name)
    # Each bucket is a task. Spark would join files into about one task for each core, and all cores would wait for the largest.
    before = spark.conf.get(BUCKETS_JOINED)
    spark.conf.set(BUCKETS_JOINED, "false")
    try:
        yield spark.table(name)
    finally:
        spark.conf.set(BUCKETS_JOINED, before)
        spark.sql(f"DROP TABLE {name}")


def _features(row: dict) -> np.ndarray:
    return np.asarray(row["x"], dtype=np.float64).reshape(len(row["patch_ids"]), -1)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch, made one at a time; lists of numbers as arrays."""
    for k in range(batch.num_rows):
        yield {name: _value(column[k]) for name, column in zip(batch.schema.names, batch.columns)}


def _value(scalar: pa.Scalar):
    kind = scalar.type
    if pa.types.is_list(kind) and scalar.is_valid and pa.types.is_primitive(kind.value_type):
        return scalar.values.to_numpy(zero_copy_only=False)
    return scalar.as_py()


def _structs(batch: pa.RecordBatch, column: str) -> Iterator[tuple[dict, dict]]:
    """Each row of a batch, and the fields of its list of structs as Arrow arrays."""
    rest = batch.drop_columns([column])
    for row, structs in zip(_rows(rest), batch.column(column)):
        yield row, dict(zip(structs.values.type.names, structs.values.flatten()))


def merge_states(n: np.ndarray, m: np.ndarray, s: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximum, sum of exponentials and weighted sum over partial softmax states, one row each."""
    top = m.max(axis=0)
    scale = np.exp(m - top)
    vectors = v.reshape(len(n), len(top), -1)
    return top, (s * scale).sum(axis=0), (vectors * scale[:, :, None]).sum(axis=0)


def _stacks(params: dict[int, dict]) -> list[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """Models of equal shape as one: their keys, and each weight with the models as its first axis."""
    alike: dict[tuple, list[int]] = {}
    for key, p in params.items():
        alike.setdefault(tuple(tr.layout(p)), []).append(key)
    return [(np.array(keys), {name: np.stack([params[k][name] for k in keys]) for name in params[keys[0]]}) for keys in alike.values()]


def _attention_bag(p: dict, spec: tr.MilSpec, y: int, x: np.ndarray, ids: np.ndarray, grads: dict, train: bool):
    """Losses and probabilities of a whole bag for a stack of models; in training, also adds to their gradients."""
    cache = tr.forward(p, x, spec.gated)
    a, h = cache["a"], cache["h"]
    e = np.exp(a - a.max(axis=1, keepdims=True))
    alpha = e / e.sum(axis=1, keepdims=True)
    pooled = np.swapaxes(alpha, 1, 2) @ h
    places = chosen = None
    if spec.inst_loss:
        values = np.swapaxes(a, 1, 2).reshape(-1, len(ids))
        ends = np.stack([tr.lowest(values, ids, spec.k_sample), tr.lowest(-values, ids, spec.k_sample)], axis=1)
        places = np.arange(len(a))[:, None, None, None], ends.reshape(len(a), -1, *ends.shape[1:])
        chosen = h[places]
    bag, inst, probs, G, dchosen = tr.bag_step(p, spec, y, pooled, chosen, grads, train)
    if train:
        dh = tr.spread(alpha, G)
        if chosen is not None:
            np.add.at(dh, places, dchosen)
        tr.backward(p, cache, dh, alpha * (h @ np.swapaxes(G, 1, 2) - (G * pooled).sum(axis=2)[:, None]), grads, spec.gated)
    return bag, inst, probs


def _best_patches(p: dict, x: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per model of a stack: the patch that scores highest (class 1 of two, else any class), ties to the smaller id, and its score."""
    probs = softmax_rows(tr.forward(p, x)["h"] @ np.swapaxes(p["head.w"], 1, 2) + p["head.b"][:, None])
    scores = probs[..., 1] if probs.shape[2] == 2 else probs.max(axis=2)
    best = tr.lowest(-scores, ids, 1)[:, 0]
    return best, scores[np.arange(len(best)), best]


def _patch_bag(p: dict, spec: tr.MilSpec, y: int, x: np.ndarray, grads: dict, train: bool):
    """Losses and probabilities of a bag whose best patch is ``x``, one row for each model of a stack."""
    cache = tr.forward(p, x[:, None], spec.gated)
    z = (cache["h"] @ np.swapaxes(p["head.w"], 1, 2))[:, 0] + p["head.b"]
    loss, dz = tr.bag_loss_and_grad(z, y, spec.bag_loss)
    if train:
        grads["head.w"] += dz[:, :, None] * cache["h"]
        grads["head.b"] += dz
        tr.backward(p, cache, dz[:, None] @ p["head.w"], None, grads, spec.gated)
    return loss, np.zeros(len(loss)), softmax_rows(z)


def _whole_slide_stage(params: dict[int, dict], spec: tr.MilSpec, learn: bool):
    """Per model and slide: losses and probabilities; per model, the summed gradient of the task's training slides."""
    stacks = _stacks(params)

    def stage(batches):
        grads = [tr.zeros_like(p) for _, p in stacks]
        learned = set()
        for batch in batches:
            for row, roles in _structs(batch, "roles"):
                x, ids = _features(row), row["patch_ids"]
                split_of = dict(zip(roles["key"].to_pylist(), roles["split"].to_pylist()))
                for (keys, p), total in zip(stacks, grads):
                    at_once = max(1, VALUES_AT_ONCE // (len(x) * p["proj.b"].shape[1]))
                    for split in sorted(set(split_of.values())):
                        train = learn and split == "train"
                        own = [i for i, key in enumerate(keys.tolist()) if split_of.get(key) == split]
                        for start in range(0, len(own), at_once):
                            some = own[start : start + at_once]
                            few = {name: w[some] for name, w in p.items()}
                            found = tr.zeros_like(few) if train else {}
                            if spec.kind == "max_instance":
                                results = _patch_bag(few, spec, row["y"], x[_best_patches(few, x, ids)[0]], found, train)
                            else:
                                results = _attention_bag(few, spec, row["y"], x, ids, found, train)
                            for name, g in found.items():
                                total[name][some] += g
                            if train:
                                learned.update(keys[some].tolist())
                            for key, bag, inst, probs in zip(keys[some].tolist(), *results):
                                yield {
                                    "fold": key, "slide_id": row["slide_id"], "y": row["y"], "split": split,
                                    "bag_loss": float(bag), "inst_loss": float(inst), "probs": probs,
                                }
        for (keys, p), total in zip(stacks, grads):
            for i, key in enumerate(keys.tolist()):
                if key in learned:
                    yield {"fold": key, "vec": tr.flatten({name: g[i] for name, g in total.items()}, tr.layout(params[key]))}

    return stage


def _forward_stage(params: dict[int, dict], spec: tr.MilSpec):
    """Per model, slide and block: the softmax state, and the patches with the highest and lowest attention."""

    def stage(batches):
        for batch in batches:
            for row in _rows(batch):
                x, ids = _features(row), row["patch_ids"]
                for role in row["roles"]:
                    if role["key"] not in params:
                        continue
                    cache = tr.forward(params[role["key"]], x, spec.gated)
                    a, h = cache["a"], cache["h"]
                    top = a.max(axis=0)
                    e = np.exp(a - top)
                    found = tr.instance_candidates(a, ids, spec.k_sample) if spec.inst_loss else []
                    chosen = np.array([[low, high] for _, high, low in found], dtype=np.int64)
                    scores = np.array([a[i, b] for b, i in enumerate(chosen)])
                    yield {
                        "fold": role["key"], "slide_id": row["slide_id"], "y": row["y"], "split": role["split"], "n": len(ids),
                        "m": top, "s": e.sum(axis=0), "v": (e.T @ h).ravel(),
                        "ids": ids[chosen.ravel()], "scores": scores.ravel(), "h": h[chosen.ravel()].ravel(),
                    }

    return stage


def _best_candidates(n: np.ndarray, ids: np.ndarray, scores: np.ndarray, h: np.ndarray, k: int, branches: int) -> list[tuple]:
    """The ``k`` lowest (side 0) and highest (side 1) patches of each branch over all blocks, ties to the smaller id.

    Every block has its candidates by branch and side, as many of each as it has patches, up to ``k``.
    """
    if not len(ids):
        return []
    place = np.concatenate([np.repeat(np.arange(2 * branches), min(k, size)) for size in n])
    h = h.reshape(len(ids), -1)
    best = []
    for branch in range(branches):
        for side in (0, 1):
            own = np.flatnonzero(place == 2 * branch + side)
            order = -scores[own] if side else scores[own]
            best += [(branch, side, int(ids[i]), h[i]) for i in own[np.lexsort((ids[own], order))[:k]]]
    return best


def _slide_stage(params: dict[int, dict], spec: tr.MilSpec, layouts):
    """Per model and slide: losses, probabilities and what the patches need for the gradient; per model, the head gradients."""

    def stage(batches):
        grads: dict[int, dict] = {}
        for batch in batches:
            for row, states in _structs(batch, "states"):
                key, train = row["fold"], row["split"] == "train"
                p = params[key]
                n = states["n"].to_numpy()
                m, s, v = (states[name].flatten().to_numpy().reshape(len(n), -1) for name in ("m", "s", "v"))
                top, sums, vectors = merge_states(n, m, s, v)
                cands = _best_candidates(n, *[states[name].flatten().to_numpy() for name in ("ids", "scores", "h")], spec.k_sample, len(top))
                pooled = vectors / sums[:, None]
                own = grads.setdefault(key, tr.zeros_like(p))
                bag, inst, probs, G, dh = tr.slide_step(
                    p, spec, row["y"], pooled, cands, own, train
                )
                yield {
                    "fold": key, "slide_id": row["slide_id"], "y": row["y"], "split": row["split"], "bag_loss": bag, "inst_loss": inst,
                    "probs": probs, "G": G.ravel(), "c": (G * pooled).sum(axis=1), "a_max": top, "a_sumexp": sums,
                    "dh_ids": np.array(list(dh) if train else [], dtype=np.int64),
                    "dh": np.concatenate(list(dh.values())) if train and dh else np.zeros(0),
                }
        for key, own in grads.items():
            yield {"fold": key, "vec": tr.flatten(own, layouts[key])}

    return stage


def _pieces(grads: dict[int, dict], layouts) -> Iterator[dict]:
    for key, own in grads.items():
        vec = tr.flatten(own, layouts[key])
        for piece, start in enumerate(range(0, len(vec), PIECE)):
            yield {"fold": key, "piece": piece, "vec": vec[start : start + PIECE]}


def _backward_stage(params: dict[int, dict], spec: tr.MilSpec, layouts):
    def stage(batches):
        grads: dict[int, dict] = {}
        for batch in batches:
            for row, sent in _structs(batch, "sent"):
                x = _features(row)
                for e in _rows(pa.RecordBatch.from_arrays(list(sent.values()), names=list(sent))):
                    p = params[e["key"]]
                    cache = tr.forward(p, x, spec.gated)
                    h = cache["h"]
                    G = e["G"].reshape(spec.n_branches, -1)
                    alpha = np.exp(cache["a"] - e["a_max"]) / e["a_sumexp"]
                    dh = alpha @ G
                    for patch_id, own in zip(e["dh_ids"], e["dh"].reshape(len(e["dh_ids"]), h.shape[1])):
                        dh[row["patch_ids"] == patch_id] += own
                    own = grads.setdefault(e["key"], tr.zeros_like(p))
                    tr.backward(p, cache, dh, alpha * (h @ G.T - e["c"]), own, spec.gated)
        yield from _pieces(grads, layouts)

    return stage


def _sum_gradients(pieces: DataFrame, sizes: dict[int, int]) -> dict[int, np.ndarray]:
    """One vector per model: the only thing of an epoch, besides its metrics, that reaches the driver."""
    arrow = to_arrow_schema(T.StructType.fromDDL(GRADIENTS))

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([v.values.to_numpy() for v in table.column("vec")], axis=0)
        return pa.Table.from_pylist([{"fold": table["fold"][0].as_py(), "piece": table["piece"][0].as_py(), "vec": total}], schema=arrow)

    out: dict[int, np.ndarray] = {}
    for row in pieces.groupBy("fold", "piece").applyInArrow(add, GRADIENTS).collect():
        start = row["piece"] * PIECE
        out.setdefault(row["fold"], np.zeros(sizes[row["fold"]]))[start : start + len(row["vec"])] = row["vec"]
    return out


def score_slides(data: DataFrame, params: dict[int, dict], spec: tr.MilSpec, learn: bool = True) -> DataFrame:
    """Per model and slide: losses and probabilities, stored. ``data``: the blocks of ``training_data``.

    Rows without a slide carry gradients: those of whole slides (unless ``learn`` is off), and those of the heads for others.
    """
    layouts = {k: tr.layout(p) for k, p in params.items()}
    rows = _run(data.filter("whole"), SLIDES, _whole_slide_stage(params, spec, learn))
    divided = data.filter("not whole")
    if not divided.isEmpty():
        if spec.kind == "max_instance":
            best = _run(divided, BEST_PATCHES, _best_patch_stage(params)).groupBy("fold", "slide_id", "y", "split").agg(
                F.max_by("x", F.struct(F.col("score"), -F.col("patch_id"))).alias("x")
            )
            rows = rows.unionByName(_run(best, SLIDES, _max_instance_stage(params, spec, layouts)))
        else:
            states = _run(divided, STATES, _forward_stage(params, spec)).groupBy("fold", "slide_id", "y", "split").agg(
                F.collect_list(F.struct("n", "m", "s", "v", "ids", "scores", "h")).alias("states")
            )
            rows = rows.unionByName(_run(states, SLIDES, _slide_stage(params, spec, layouts)))
    return store_step(rows, "training")


def gradients(data: DataFrame, slides: DataFrame, params: dict[int, dict], spec: tr.MilSpec) -> dict[int, np.ndarray]:
    """Summed gradient of every model over its training slides, from the rows of ``score_slides``."""
    layouts = {k: tr.layout(p) for k, p in params.items()}
    sizes = {k: sum(int(np.prod(s)) for _, s in lay) for k, lay in layouts.items()}
    heads = slides.filter("slide_id is null").select("fold", "vec")
    total = _run(heads, GRADIENTS, lambda batches: (
        {"fold": r["fold"], "piece": piece, "vec": r["vec"][start : start + PIECE]}
        for b in batches for r in _rows(b) for piece, start in enumerate(range(0, len(r["vec"]), PIECE))
    ))
    divided = data.filter("not whole")
    if spec.kind != "max_instance" and not divided.isEmpty():
        sent = slides.filter("G is not null and split = 'train'").groupBy("slide_id").agg(
            F.collect_list(F.struct(F.col("fold").alias("key"), "G", "c", "a_max", "a_sumexp", "dh_ids", "dh")).alias("sent")
        )
        parts = divided.select("slide_id", "part").join(sent, "slide_id")
        rows = divided.join(parts, ["slide_id", "part"]).select("patch_ids", "x", "sent")
        total = total.unionByName(_run(rows, GRADIENTS, _backward_stage(params, spec, layouts)))
    return _sum_gradients(total, sizes)


def slide_metrics(slides: DataFrame, n_classes: int) -> list[dict]:
    """Per model and split: slides, mean losses, error and the share of each class that is predicted right (null without any)."""
    hit = (F.array_position("probs", F.array_max("probs")) - 1 == F.col("y")).cast("double")
    return [r.asDict() for r in slides.filter("slide_id is not null").groupBy("fold", "split").agg(
        F.count("*").alias("n_slides"), F.avg("bag_loss").alias("bag_loss"), F.avg("inst_loss").alias("inst_loss"),
        (1 - F.avg(hit)).alias("error"), F.array(*[F.avg(F.when(F.col("y") == c, hit)) for c in range(n_classes)]).alias("class_acc"),
    ).collect()]


def slide_auc(slides: DataFrame, keys: list[str], n_classes: int) -> DataFrame:
    """ROC area of class 1 for two classes, else the mean area of each class against the rest."""
    scores = slides.select(*keys, "y", F.posexplode("probs").alias("class", "score"))
    if n_classes == 2:
        scores = scores.filter(F.col("class") == 1)
    areas = pairwise_auc(scores, [*keys, "class"], "score", F.col("y") == F.col("class"))
    return areas.groupBy(*keys).agg(F.avg("auc").alias("auc"))


def _add_auc(history: list[dict], epochs: list[DataFrame], n_classes: int) -> None:
    """The areas of all epochs in one job."""
    rows = None
    for epoch, slides in enumerate(epochs):
        own = slides.filter("slide_id is not null").select(F.lit(epoch).alias("epoch"), "fold", "split", "y", "probs")
        rows = own if rows is None else rows.unionByName(own)
    areas = {(r.epoch, r.fold, r.split): r.auc for r in slide_auc(rows, ["epoch", "fold", "split"], n_classes).collect()} if rows else {}
    for row in history:
        row["auc"] = areas.get((row["epoch"], row["fold"], row["split"]))


def fit(
    bags: DataFrame,
    roles: DataFrame,
    spec: tr.MilSpec,
    keys: list[int],
    epochs: int = 50,
    lr: float | dict = 5e-3,
    weight_decay: float = 1e-5,
    patience: int = 10,
    stop_epoch: int = 20,
    seed: int = 1,
    specs: dict | None = None,
) -> FitResult:
    """Train one model per key with full-batch Adam steps and early stopping on validation loss.

    ``bags``: one row per distinct patch (``slide_id, patch_id, features``),
    laid out by slide. ``roles``: ``slide_id, y, roles array<struct<key int,
    split string>>``. ``specs`` and a dict ``lr`` give per-key layer widths and
    learning rates (a grid search); losses and model family come from ``spec``.
    Returns the best-epoch weights per key and the per-epoch history.
    """
    specs = specs or {k: spec for k in keys}
    lrs = lr if isinstance(lr, dict) else {k: lr for k in keys}
    params = {k: tr.init_params(specs[k], seed + k) for k in keys}
    layouts = {k: tr.layout(params[k]) for k in keys}
    sizes = {k: sum(int(np.prod(s)) for _, s in layouts[k]) for k in keys}
    if sum(sizes.values()) > MAX_MODEL_VALUES:
        raise ValueError("models exceed the broadcast bound")
    opt = {k: tr.Adam(sizes[k], lrs[k], weight_decay) for k in keys}
    theta = {k: tr.flatten(params[k], layouts[k]) for k in keys}
    result = FitResult(params={k: tr.unflatten(theta[k].copy(), layouts[k]) for k in keys})
    best_loss = {k: None for k in keys}
    counter = {k: 0 for k in keys}
    active, stored = list(keys), []
    with training_data(bags, roles) as data:
        for epoch in range(epochs):
            current = {k: tr.unflatten(theta[k], layouts[k]) for k in active}
            slides = score_slides(data, current, spec)
            stored.append(slides)
            grads = gradients(data, slides, current, spec)
            metrics = [m | {"epoch": epoch} for m in slide_metrics(slides, spec.n_classes)]
            result.history += metrics
            val = {m["fold"]: m["bag_loss"] for m in metrics if m["split"] == "val"}
            n_train = {m["fold"]: m["n_slides"] for m in metrics if m["split"] == "train"}
            for k in list(active):
                theta_before = theta[k].copy()
                if k in grads and n_train.get(k):
                    theta[k] = opt[k].step(theta[k], grads[k] / n_train[k])
                loss = val.get(k)
                if loss is None:
                    continue
                if best_loss[k] is None or loss <= best_loss[k]:
                    best_loss[k] = loss
                    counter[k] = 0
                    result.best_epoch[k] = epoch
                    result.params[k] = tr.unflatten(theta_before, layouts[k])
                else:
                    counter[k] += 1
                    if counter[k] >= patience and epoch > stop_epoch:
                        active.remove(k)
            if not active:
                break
    for k in keys:
        if k not in result.best_epoch:
            result.params[k] = tr.unflatten(theta[k], layouts[k])
    _add_auc(result.history, stored, spec.n_classes)
    return result


def continue_training(
    bags: DataFrame,
    roles: DataFrame,
    spec: tr.MilSpec,
    params: dict[int, dict[str, np.ndarray]],
    epochs: int,
    lr: float = 1e-2,
    momentum: float = 0.9,
    weight_decay: float = 1e-5,
) -> FitResult:
    """Go on training saved models with full-batch momentum steps, without early stopping.

    ``bags`` and ``roles`` as for ``fit``; models without a training slide are left out. The history describes every model after each
    update, with epochs counted from 1.
    """
    trained = {r[0] for r in roles.select(F.explode("roles").alias("r")).filter("r.split = 'train'").select("r.key").distinct().collect()}
    layouts = {k: tr.layout(p) for k, p in params.items() if k in trained}
    theta = {k: tr.flatten(params[k], layout) for k, layout in layouts.items()}
    opt = {k: tr.Momentum(len(theta[k]), lr, momentum, weight_decay) for k in theta}
    result = FitResult(params={k: params[k] for k in theta})
    if not theta:
        return result
    with training_data(bags, roles) as data:
        slides = score_slides(data, result.params, spec)
        counts = {m["fold"]: m["n_slides"] for m in slide_metrics(slides, spec.n_classes) if m["split"] == "train"}
        for epoch in range(1, epochs + 1):
            grads = gradients(data, slides, result.params, spec)
            theta = {k: opt[k].step(v, grads[k] / counts[k]) if k in counts else v for k, v in theta.items()}
            result.params = {k: tr.unflatten(theta[k], layouts[k]) for k in theta}
            slides = score_slides(data, result.params, spec)
            result.history += [m | {"epoch": epoch} for m in slide_metrics(slides, spec.n_classes) if m["fold"] in counts]
    return result


def predict_with(params: dict[int, dict], spec: tr.MilSpec, bags: DataFrame, roles: DataFrame) -> DataFrame:
    """Per (key, slide): probabilities and predicted class of the given weights."""
    with training_data(bags, roles) as data:
        rows = score_slides(data, params, spec, learn=False)
    return rows.filter("slide_id is not null").select(
        "fold", "slide_id", "split", "y", "probs",
        (F.array_position("probs", F.array_max("probs")) - 1).cast("int").alias("y_hat"),
    )


def _best_patch_stage(params: dict[int, dict]):
    """Per model, slide and block: the best patch."""

    def stage(batches):
        for batch in batches:
            for row in _rows(batch):
                x, ids = _features(row), row["patch_ids"]
                for role in row["roles"]:
                    if role["key"] in params:
                        (i,), (score,) = _best_patches({name: w[None] for name, w in params[role["key"]].items()}, x, ids)
                        yield {
                            "fold": role["key"], "slide_id": row["slide_id"], "y": row["y"], "split": role["split"],
                            "score": score, "patch_id": int(ids[i]), "x": x[i].copy(),
                        }

    return stage


def _max_instance_stage(params: dict[int, dict], spec: tr.MilSpec, layouts):
    def stage(batches):
        grads: dict = {}
        for batch in batches:
            for row in _rows(batch):
                p = params[row["fold"]]
                own = grads.setdefault(row["fold"], tr.zeros_like(p))
                (loss,), (inst,), (probs,) = _patch_bag(
                    {name: w[None] for name, w in p.items()}, spec, row["y"], row["x"][None], {name: g[None] for name, g in own.items()},
                    row["split"] == "train",
                )
                yield {
                    "fold": row["fold"], "slide_id": row["slide_id"], "y": row["y"], "split": row["split"], "bag_loss": loss,
                    "inst_loss": inst, "probs": probs,
                }
        for key, own in grads.items():
            yield {"fold": key, "vec": tr.flatten(own, layouts[key])}

    return stage
