"""Named runs go on from what they wrote; stores split large slides."""

from __future__ import annotations

import os
import uuid

from helpers import spark_rows
from tessera.plans import streams, tissue
from tessera.session import job_folder


def test_second_patching_run_skips_finished_slides(spark, small):
    run = uuid.uuid4().hex
    first = spark_rows(tissue.patch_from_stored_contours(spark, small, run))
    status = f"{job_folder(spark, 'coordinates', run)}_status"
    slides = spark_rows(spark.read.parquet(status))
    assert first and slides
    assert spark_rows(tissue.patch_from_stored_contours(spark, small, run)) == first
    assert spark_rows(spark.read.parquet(status)) == slides


def test_second_stream_run_reads_nothing_again(spark, odd):
    run = uuid.uuid4().hex
    first = spark_rows(streams.stream_slide_arrivals(spark, odd, run))
    updates = f"{job_folder(spark, 'arrivals', run)}/updates"
    written = spark.read.parquet(updates).count()
    assert spark_rows(streams.stream_slide_arrivals(spark, odd, run)) == first
    assert spark.read.parquet(updates).count() == written
