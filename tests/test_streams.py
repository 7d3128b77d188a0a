"""Streaming jobs: the final state equals the batch answer, across several
micro-batches and after a restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from helpers import load, spark_rows
from tessera.plans import metrics, streams
from tessera.sources.tables import table_path
from tessera.streaming import jobs


def _split_table(src_base, name, order_col, parts):
    """Write a table as several files in time order, to arrive as separate micro-batches."""
    folder = tempfile.mkdtemp(prefix="stream-input-")
    table = pq.read_table(table_path(src_base, name)).sort_by(order_col)
    step = -(-table.num_rows // parts)
    os.makedirs(os.path.join(folder, f"{name}.parquet"))
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{name}.parquet", f"part-{i:03d}.parquet"))
    return folder


def test_early_stopping_stream_matches_batch(spark, small):
    folder = _split_table(small, "epoch_log", "logged_at", 4)
    out = tempfile.mkdtemp(prefix="stream-out-")
    source = jobs._stream(spark, folder, "epoch_log", max_files=1)
    jobs.early_stopping_stream(spark, source, f"{out}/updates", f"{out}/checkpoint")
    first = spark_rows(jobs.latest_stops(spark, f"{out}/updates"))
    assert first == spark_rows(metrics.early_stopping(spark, small))
    jobs.early_stopping_stream(spark, jobs._stream(spark, folder, "epoch_log"), f"{out}/updates", f"{out}/checkpoint")
    assert spark_rows(jobs.latest_stops(spark, f"{out}/updates")) == first


def test_slide_arrivals_earliest_listing(spark, odd):
    got = {r.slide_id: r for r in streams.stream_slide_arrivals(spark, odd).collect()}
    files = load(odd, "slide_files")
    files = files[files.level_dims.notna()]
    ext = files.path.str.rsplit("/", n=1).str[-1].str.rsplit(".", n=1).str[-1].str.lower()
    files = files[ext.isin(["svs", "ndpi", "tif", "mrxs"])]
    files = files.assign(slide_id=files.path.str.rsplit("/", n=1).str[-1].str.rsplit(".", n=1).str[0])
    assert set(got) == set(files.slide_id)
    for slide, g in files.groupby("slide_id"):
        best = g.sort_values(["listed_at", "path"]).iloc[0]
        assert got[slide].path == best.path


def test_feature_ingest_counts_each_patch_once(spark, odd):
    folder = _split_table(odd, "patch_features", "patch_id", 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    jobs.feature_ingest(spark, jobs._stream(spark, folder, "patch_features", max_files=1), f"{out}/store", f"{out}/cp")
    got = {r.slide_id: r.n_patches for r in jobs.bag_inventory(spark.read.parquet(f"{out}/store")).collect()}
    feats = load(odd, "patch_features")
    assert got == feats.groupby("slide_id").patch_id.nunique().to_dict()
