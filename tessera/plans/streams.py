"""Streaming jobs run to completion over the tables available now.

Each job streams a table folder with ``availableNow``, commits to a checkpoint
under the cluster's checkpoint folder, and returns the final state read back
from its sink. A job called again with the same ``run`` resumes from its last commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import job_folder
from tessera.sources.stores import read_slides
from tessera.sources.stores import upsert_patch_features as upsert
from tessera.sources.tables import read_table
from tessera.streaming import jobs


def stream_slide_arrivals(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Manifest built from the stream of listed files: each slide once, with its case and first listing."""
    out = job_folder(spark, "arrivals", run)
    jobs.slide_arrivals(spark, jobs._stream(spark, base, "slide_files"), f"{out}/updates", f"{out}/checkpoint")
    return jobs.latest_manifest(spark, f"{out}/updates")


def stream_early_stopping(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Best validation epoch and stop epoch per run and fold, maintained from the training-log stream."""
    out = job_folder(spark, "early_stopping", run)
    jobs.early_stopping_stream(spark, jobs._stream(spark, base, "epoch_log"), f"{out}/updates", f"{out}/checkpoint")
    return jobs.latest_stops(spark, f"{out}/updates")


def stream_feature_ingest(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Per-slide bag inventory of the patch store fed by the feature stream (each patch once)."""
    out = job_folder(spark, "feature_ingest", run)
    jobs.feature_ingest(spark, jobs._stream(spark, base, "patch_features"), f"{out}/store", f"{out}/checkpoint")
    return jobs.bag_inventory(read_slides(spark, f"{out}/store"))


def upsert_patch_features(spark: SparkSession, base: str) -> DataFrame:
    """Merge feature rows into a per-slide patch store twice (the rerun changes
    nothing) and return the store: one row per patch with its vector length."""
    store = job_folder(spark, "patch_store")
    feats = read_table(spark, base, "patch_features", ["patch_id", "slide_id", "x", "y", "features"])
    upsert(feats, store)
    upsert(read_slides(spark, store).checkpoint(), store)
    back = read_slides(spark, store)
    return back.select("patch_id", "slide_id", "x", "y", F.size("features").cast("int").alias("dim"))


UPSERT_PATCH_FEATURES_SQL = r"""
SELECT DISTINCT ON (patch_id) patch_id, slide_id, x, y, len(features)::INTEGER AS dim FROM patch_features
"""
