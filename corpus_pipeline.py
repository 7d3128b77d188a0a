"""Prepare a corpus for training: five stages, each over all documents that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.decontamination import drop_contaminated
from tessera.llm.mixing import sample_mixture
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.repeated_passages import drop_repeated_passages
from tessera.llm.toxicity import drop_toxic
from tessera.session import store_step
from tessera.sources.tables import read_table

STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("mixture", sample_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each keeps is stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_step(stage(spark, docs, sf_dir), f"pipeline/{name}")
    return docs
