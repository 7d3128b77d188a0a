"""Find passages of benchmark items in training documents by winnowing.

Both sides hash every run of ``GRAM`` words and keep the smallest hash of each sliding window of
``WINDOW - GRAM + 1`` runs. Two texts that share ``WINDOW`` words in a row keep the same hash
there, so a join of the kept hashes finds every such span. Each hit is then extended: the
words around it are compared, and every shared window that contains it counts. An item that
is shorter than a window is looked up as a whole, at every position.

Only DataFrame functions are used. The item side is broadcast in parts of at most
``PART_SEEDS`` hashes, with one pass over the documents for each part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import let, lower_ascii
from tessera.session import store_step
from tessera.sources.tables import read_table

WINDOW = 10
GRAM = 5
PART_SEEDS = 200_000
# A kept hash is one long: the hash above, the word position in the low bits.
POSITION_BITS = 28
_POSITION_MASK = (1 << POSITION_BITS) - 1


def words(text: Column) -> Column:
    """Words of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased."""
    split = F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(split, "")


def _runs(hashes: Column, length: int) -> Column:
    """The packed hash and position of every run of ``length`` words."""
    def packed(i: Column) -> Column:
        value = F.xxhash64(F.lit(length), *[hashes[i + k] for k in range(length)])
        return F.shiftleft(value, POSITION_BITS).bitwiseOR(i.cast("long"))

    last = F.size(hashes) - length
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), packed)).otherwise(
        F.array().cast("array<long>")
    )


def winnowed(hashes: Column) -> Column:
    """Distinct smallest run hashes of all sliding windows; empty below ``WINDOW`` words."""
    span = WINDOW - GRAM + 1

    def smallest(runs: Column) -> Column:
        last = F.size(runs) - span
        lows = F.transform(
            F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.least(*[runs[i + k] for k in range(span)])
        )
        return F.when(last >= 0, F.array_distinct(lows)).otherwise(F.array().cast("array<long>"))

    return let(_runs(hashes, GRAM), smallest)


def _hashes(column: str) -> Column:
    return F.transform(column, lambda w: F.xxhash64(w))


def _item_seeds(items: DataFrame) -> DataFrame:
    """Kept hashes of the items with the words around them: ``context``, in which the hit starts at ``before``."""
    items = items.select("item_id", words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    items = items.withColumn("n", F.size("words"))
    position = F.col("seed").bitwiseAND(_POSITION_MASK).cast("int")
    long_items = items.filter(F.col("n") >= WINDOW).select(
        "item_id", "words", F.explode(let(_hashes("words"), winnowed)).alias("seed")
    ).select(
        "item_id", F.shiftright("seed", POSITION_BITS).alias("key"),
        F.least(position, F.lit(WINDOW - GRAM)).alias("before"), F.lit(WINDOW).alias("length"),
        F.slice("words", F.greatest(position - (WINDOW - GRAM), F.lit(0)) + 1, 2 * WINDOW - GRAM).alias("context"),
    )
    short_items = [
        items.filter(F.col("n") == n).select(
            "item_id", F.shiftright(let(_hashes("words"), lambda h: _runs(h, n))[0], POSITION_BITS).alias("key"),
            F.lit(0).alias("before"), F.lit(n).alias("length"), F.col("words").alias("context"),
        )
        for n in range(1, WINDOW)
    ]
    return reduce(DataFrame.unionByName, short_items, long_items)


def _shared_windows() -> Column:
    """Starts of the shared windows that contain the joined hit."""
    position = F.col("seed").bitwiseAND(_POSITION_MASK).cast("int")

    def shared(back: Column) -> Column:
        item = F.slice("context", F.col("before") - back + 1, F.col("length"))
        start = F.greatest(position - back, F.lit(0)) + 1
        return (position >= back) & (F.size(item) == F.col("length")) & (F.slice("words", start, F.col("length")) == item)

    return F.transform(F.filter(F.sequence(F.lit(0), F.col("before")), shared), lambda back: position - back)


def benchmark_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs``: ``doc_id``, ``text``; ``items``: ``item_id``, ``text``; other columns are ignored.

    Returns one row per document: ``doc_id``, ``text_key`` (a hash of the text), ``n_words``, ``spans``
    (distinct shared windows as word positions ``start`` and ``end``, in order), ``n_hit`` (words inside
    them) and ``item_ids``. A null or empty text has no words and no hits; so has an empty item.
    Repeated rows are returned as often as they occur.
    """
    seeds = store_step(_item_seeds(items), "decontamination")
    sizes = {r["length"]: r["n"] for r in seeds.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    short = sorted(n for n in sizes if n < WINDOW)
    parts = max(1, -(-sum(sizes.values()) // PART_SEEDS))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("words"))
    # A null seed stands for the document itself, so that one pass counts its words and finds its hits.
    own = F.array(F.lit(None).cast("long"))
    found = let(_hashes("words"), lambda h: F.concat(winnowed(h), *[_runs(h, n) for n in short]))
    rows = texts.select("doc_id", "text_key", "words", F.explode(F.concat(own, found)).alias("seed"))
    rows = rows.withColumn("key", F.shiftright("seed", POSITION_BITS))
    matched = []
    for part in range(parts):
        side = seeds.filter(F.pmod(F.xxhash64("key"), F.lit(parts)) == part)
        hits = rows.join(F.broadcast(side), "key", "left").filter("seed IS NULL OR length IS NOT NULL")
        matched.append(hits.select(
            "doc_id", "text_key", "item_id", "length", F.when(F.col("seed").isNull(), F.size("words")).alias("n_words"),
            F.when(F.col("seed").isNull() & F.lit(part == 0), 1).alias("own"),
            F.explode_outer(F.when(F.col("length").isNotNull(), _shared_windows())).alias("start"),
        ).filter("n_words IS NOT NULL OR start IS NOT NULL"))
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    merged = reduce(DataFrame.unionByName, matched).groupBy("doc_id", "text_key").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count("own").alias("copies"),
        F.array_sort(F.collect_set(F.when(F.col("start").isNotNull(), span))).alias("spans"),
        F.collect_set(F.when(F.col("start").isNotNull(), F.col("item_id"))).alias("item_ids"),
    )
    nothing = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("until"))
    covered = F.aggregate("spans", nothing, lambda acc, s: F.struct(
        (acc["hit"] + F.greatest(s["end"] - F.greatest(s["start"], acc["until"]), F.lit(0))).alias("hit"),
        F.greatest(s["end"], acc["until"]).alias("until"),
    ), lambda acc: acc["hit"].cast("long"))
    return merged.select(
        "doc_id", "text_key", "n_words", "spans", covered.alias("n_hit"), "item_ids",
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"),
    ).drop("_copy")


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items found."""
    hits = benchmark_hits(
        read_table(spark, base, "documents", ["doc_id", "text"]), read_table(spark, base, "benchmark", ["item_id", "text"])
    )
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop every document that holds a benchmark passage."""
    hits = benchmark_hits(docs, read_table(spark, base, "benchmark", ["item_id", "text"]))
    found = hits.filter("n_hit > 0").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    match = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_key"])
    return docs.join(found, match, "left_anti")
