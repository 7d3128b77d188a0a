"""Connected components of a distributed graph by hooking and pointer jumping.

Vertices and edges are DataFrames. Every vertex points to a smaller vertex of
its component. A round reads the label of every label, offers it to the
neighbours and to the neighbours' own labels, and keeps the smallest offer, so
long chains shrink by half or more each time and the number of rounds grows
with the logarithm of the longest path. Labels are stored in the
cluster's checkpoint folder each round; the driver only sees one flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import store_step


def min_label_components(vertices: DataFrame, edges: DataFrame, keys=("slide_id",)) -> DataFrame:
    """``vertices``: keys + ``v``; ``edges``: keys + ``a``, ``b`` (undirected).

    Returns keys + ``v``, ``label`` where label is the smallest vertex id of
    the component.
    """
    keys = list(keys)
    both = edges.select(*keys, "a", "b").unionByName(edges.select(*keys, F.col("b").alias("a"), F.col("a").alias("b")))
    both = store_step(both.filter(F.col("a") != F.col("b")).distinct(), "components")
    labels = store_step(vertices.select(*keys, "v", F.col("v").alias("label")).distinct(), "components")
    while True:
        top = labels.select(*keys, F.col("v").alias("label"), F.col("label").alias("top"))
        pointed = labels.join(top, [*keys, "label"])
        offers = both.join(pointed.select(*keys, F.col("v").alias("a"), "top"), [*keys, "a"]).join(
            labels.select(*keys, F.col("v").alias("b"), "label"), [*keys, "b"]
        )
        updated = store_step(
            pointed.select(*keys, "v", F.explode(F.array("label", "top")).alias("label"))
            .unionByName(
                offers.select(*keys, F.explode(F.array("b", "label")).alias("v"), F.col("top").alias("label"))
            )
            .groupBy(*keys, "v")
            .agg(F.min("label").alias("label")),
            "components",
        )
        changed = updated.join(labels.withColumnRenamed("label", "_old"), [*keys, "v"]).filter(
            F.col("label") != F.col("_old")
        )
        labels = updated
        if changed.isEmpty():
            return labels
