"""Sample documents so that token shares meet source, language and topic targets at once.

Token counts are summed per cell (source, language, topic). Iterative proportional fitting scales
the cells to each set of targets in turn until all of them hold. A cell's weight over its
tokens is the rate at which its documents are seen; it may exceed one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.ranking import join_on, seeded_draw
from tessera.session import store_step
from tessera.sources.tables import read_table

# A value's target is its natural share to this power: 1 keeps the share, 0 makes all values equal.
TEMPERATURES = {"source": 0.5, "lang": 0.5, "topic": 0.7}
# Expected size of the sample over that of the corpus, in tokens.
SIZE = 1.0
TOLERANCE = 1e-4
ROUNDS_PER_STEP, MAX_STEPS = 4, 25
SEED = 11
# Cells up to this number are broadcast; beyond it the join shuffles.
BROADCAST_CELLS = 100_000


def topic_of(text: Column) -> Column:
    """A coarse topic from the form of the text: tables, symbol-heavy text, short notes or prose."""
    return (
        F.when(text.contains(" | "), "table")
        .when(text.rlike(r"[#$%&*]{3}"), "symbols")
        .when(F.char_length(text) < 200, "note")
        .otherwise("prose")
    )


def rake(cells: DataFrame, temperatures: dict[str, float]) -> DataFrame:
    """``cells``: one column per dimension and ``tokens``. Adds ``weight``, whose sums over every dimension
    are in proportion to that dimension's targets. Null is a value like any other; cells without tokens
    keep weight 0. Targets that contradict each other are met as nearly as ``MAX_STEPS`` allow."""
    def total(column: str, dimension: str) -> Column:
        return F.sum(column).over(Window.partitionBy(dimension))

    targets = {d: F.pow(total("tokens", d), F.lit(t)).alias(f"_{d}") for d, t in temperatures.items()}
    fitted = store_step(cells.select("*", *targets.values(), F.col("tokens").cast("double").alias("weight")), "mixing")
    for _ in range(MAX_STEPS):
        for _ in range(ROUNDS_PER_STEP):
            for d in temperatures:
                scaled = F.col("weight") * F.col(f"_{d}") / total("weight", d)
                fitted = fitted.withColumn("weight", F.when(F.col("weight") > 0, scaled).otherwise(0.0))
        fitted = store_step(fitted, "mixing")
        # After the last dimension its own ratios are even; the others show how far the fit is.
        spreads = [
            fitted.filter("weight > 0").groupBy(d).agg((F.sum("weight") / F.first(f"_{d}")).alias("r")).agg(
                (F.max("r") / F.min("r") - 1).alias("spread")
            ).first()["spread"]
            for d in temperatures
        ]
        if max(s or 0.0 for s in spreads) < TOLERANCE:
            break
    return fitted.select(*cells.columns, "weight")


def sampling_rates(docs: DataFrame) -> DataFrame:
    """Adds ``topic``, ``n_tokens``, ``rate`` and ``copies`` to ``docs`` (``doc_id``, ``text``, ``source``, ``lang``).

    ``copies`` is the rate rounded up or down by a draw that depends only on ``doc_id``, so its expected
    value is the rate. A text without words counts no tokens and is seen zero times. Columns of ``docs``
    with the names of the added ones are replaced.
    """
    docs = docs.drop("topic", "n_tokens", "rate", "copies").withColumn("topic", topic_of(F.coalesce("text", F.lit("")))).withColumn(
        "n_tokens", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    )
    dimensions = list(TEMPERATURES)
    cells = store_step(docs.groupBy(*dimensions).agg(F.sum("n_tokens").alias("tokens")), "mixing")
    fitted = rake(cells, TEMPERATURES)
    sums = fitted.agg(F.sum("tokens").alias("tokens"), F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("n")).first()
    scale = SIZE * (sums["tokens"] or 0) / (sums["weight"] or 1.0)
    rates = fitted.select(
        *dimensions, F.when(F.col("tokens") > 0, scale * F.col("weight") / F.col("tokens")).otherwise(0.0).alias("rate")
    )
    rated = join_on(docs, F.broadcast(rates) if sums["n"] <= BROADCAST_CELLS else rates, dimensions)
    draw = F.pmod(seeded_draw(SEED, F.coalesce("doc_id", F.lit(-1))), F.lit(1 << 30)) / float(1 << 30)
    rated = rated.withColumn("rate", F.when(F.col("n_tokens") > 0, F.col("rate")).otherwise(0.0))
    return rated.withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))


def mixture(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its cell, its tokens, its sampling rate and how often the sample holds it."""
    rated = sampling_rates(read_table(spark, base, "documents", ["doc_id", "source", "lang", "text"]))
    return rated.select("doc_id", "source", "lang", "topic", "n_tokens", "rate", "copies")


def sample_mixture(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The sampled documents, each once, with ``copies``: how often a training run should see it."""
    rated = sampling_rates(docs)
    return rated.filter("copies > 0")
