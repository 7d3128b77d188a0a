"""Structured Streaming jobs over growing tables.

Each job reads a table folder as a file stream, keeps its state in Spark's
state store or in a per-slide store, and commits progress to a checkpoint
location, so a stopped job resumes from the last committed offset. Sinks are
``foreachBatch`` writers that are idempotent per batch id.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tessera.functions.paths import case_from_folder, is_slide_file, stem
from tessera.operators.training_log import PATIENCE, STOP_EPOCH
from tessera.sources.stores import read_slides, write_slides
from tessera.sources.tables import table_path


def _stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one table: its folder of part files, or a single file
    (matched by a glob so the stream source accepts it)."""
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    if not _is_folder(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _append_batch(path: str):
    """A foreachBatch sink appending each batch under its batch id; a replayed batch
    overwrites its own folder, so retries do not duplicate rows."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{path}/batch_id={batch_id}"
        )

    return sink


def slide_arrivals(spark: SparkSession, source: DataFrame, out: str, checkpoint: str) -> None:
    """Stream of listed files → manifest updates: per slide the earliest listing
    (ties to the smaller path), kept in the state store and emitted when it changes."""
    files = source.filter(is_slide_file("path") & F.col("level_dims").isNotNull()).select(
        stem("path").alias("slide_id"), case_from_folder("path").alias("case_id"), "path", "listed_at"
    )
    first = files.groupBy("slide_id").agg(
        F.min(F.struct("listed_at", "path", "case_id")).alias("_f")
    )
    _run(first.writeStream.outputMode("update").foreachBatch(_append_batch(out)), checkpoint)


def latest_manifest(spark: SparkSession, out: str) -> DataFrame:
    updates = spark.read.parquet(out)
    latest = updates.groupBy("slide_id").agg(F.min("_f").alias("_f"))
    return latest.select(
        "slide_id", F.col("_f.case_id").alias("case_id"), F.col("_f.path").alias("path"),
        F.col("_f.listed_at").alias("first_listed_at"),
    )


STOP_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("best_epoch", T.IntegerType()),
    T.StructField("best_loss", T.DoubleType()),
    T.StructField("stop_epoch", T.IntegerType()),
    T.StructField("n_epochs", T.IntegerType()),
])
STATE_SCHEMA = T.StructType([T.StructField("entries", T.StringType())])


def replay(entries: dict, patience: int = PATIENCE, stop_epoch: int = STOP_EPOCH):
    """Early-stopping replay over {epoch: (logged_at, loss)}; same rule as the batch job."""
    losses = [(e, v[1]) for e, v in sorted(entries.items()) if v[1] is not None]
    best_epoch = best_loss = stop = None
    low = None
    counter = 0
    used = 0
    for epoch, loss in losses:
        used += 1
        if low is None or loss <= low:
            low = loss
            best_epoch, best_loss = epoch, loss
            counter = 0
        else:
            counter += 1
        if counter >= patience and epoch > stop_epoch:
            stop = epoch
            break
    return best_epoch, best_loss, stop, used


def _early_stop_state(key, frames, state):
    run_id, fold = key
    entries = {}
    if state.exists:
        entries = {int(k): tuple(v) for k, v in json.loads(state.get[0]).items()}
    for pdf in frames:
        for r in pdf.itertuples(index=False):
            if r.split != "val":
                continue
            ts = pd.Timestamp(r.logged_at).isoformat()
            loss = None if pd.isna(r.bag_loss) else float(r.bag_loss)
            cur = entries.get(int(r.epoch))
            if cur is None or ts > cur[0]:
                entries[int(r.epoch)] = (ts, loss)
    state.update((json.dumps({str(k): list(v) for k, v in entries.items()}),))
    best_epoch, best_loss, stop, used = replay(entries)
    yield pd.DataFrame([{
        "run_id": run_id, "fold": int(fold), "best_epoch": best_epoch, "best_loss": best_loss,
        "stop_epoch": stop, "n_epochs": used,
    }]).astype({"best_epoch": "Int32", "stop_epoch": "Int32", "n_epochs": "int32", "fold": "int32"})


def early_stopping_stream(spark: SparkSession, source: DataFrame, out: str, checkpoint: str) -> None:
    """Per (run, fold) state: the latest validation entry per epoch; every batch
    re-emits the replayed best and stop epochs for the groups it touched."""
    rows = source.select("run_id", "fold", "epoch", "split", "bag_loss", "logged_at")
    result = rows.groupBy("run_id", "fold").applyInPandasWithState(
        _early_stop_state, STOP_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    _run(result.writeStream.outputMode("update").foreachBatch(_append_batch(out)), checkpoint)


def latest_stops(spark: SparkSession, out: str) -> DataFrame:
    updates = spark.read.parquet(out)
    latest = updates.groupBy("run_id", "fold").agg(F.max_by(F.struct(*STOP_SCHEMA.names[2:]), "batch_id").alias("_s"))
    # A fold without a usable validation loss has no best epoch yet.
    return latest.filter("_s.best_epoch IS NOT NULL").select(
        "run_id", "fold", *[F.col(f"_s.{c}").alias(c) for c in STOP_SCHEMA.names[2:]]
    )


def merge_features(spark: SparkSession, batch: DataFrame, store: str) -> None:
    """Upsert feature rows into the per-slide patch store by patch_id.

    The touched slides' stored rows are combined with the batch (batch rows win
    per patch_id), materialised to the checkpoint folder so the store is no
    longer read, and written back with per-slide overwrite.
    """
    incoming = batch.dropDuplicates(["patch_id"]).select("patch_id", "slide_id", "x", "y", "features")
    touched = incoming.select("slide_id").distinct()
    try:
        existing = read_slides(spark, store).join(touched, "slide_id", "left_semi")
        kept = existing.join(incoming.select("patch_id"), "patch_id", "left_anti").select(*incoming.columns)
        merged = kept.unionByName(incoming)
    except AnalysisException:
        merged = incoming
    write_slides(merged.checkpoint(), store)


def feature_ingest(spark: SparkSession, source: DataFrame, store: str, checkpoint: str) -> None:
    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_features(spark, batch, store)

    _run(source.writeStream.foreachBatch(sink), checkpoint)


def bag_inventory(store: DataFrame) -> DataFrame:
    return store.groupBy("slide_id").agg(
        F.count_distinct("patch_id").alias("n_patches"),
        F.min("x").alias("min_x"), F.min("y").alias("min_y"), F.max("x").alias("max_x"), F.max("y").alias("max_y"),
        F.max(F.size("features")).cast("int").alias("dim"),
    )

