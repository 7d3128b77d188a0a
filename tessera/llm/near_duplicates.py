"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets.

1. Every text becomes its set of word shingles and a signature: the hash range is cut into
   equal bins, and each bin keeps its smallest hash. An empty bin copies a filled one, in an
   order drawn once per bin (optimal densification), so short texts get full signatures too.
2. Texts with equal sets count once. Signatures are cut into bands; texts that agree on a
   band share a bucket, and every bucket links its members to its smallest one (a star), so
   pairs grow with the members, not with their square.
3. The stars only say which texts may be alike. The texts of each connected candidate group are
   compared on their full sets, in blocks of bounded size, so that no link is lost when
   two members are alike but neither is like the centre. A block returns one row per member.
4. The confirmed links give the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.ranking import join_on
from tessera.llm.text import chain_hashes, shingle_set
from tessera.operators.components import min_label_components
from tessera.session import store_step
from tessera.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# Two texts at the threshold share no band with probability (1 - 0.75 ** 5) ** 32 < 0.0002.
BANDS, BAND_ROWS = 32, 5
BINS = BANDS * BAND_ROWS
# Texts and shingles in one block of a candidate group, and columns compared at once.
BLOCK_TEXTS, BLOCK_SHINGLES, MATRIX_COLUMNS = 512, 1_000_000, 4096

# Row i: the rank of every bin as a source for the empty bin i.
_SOURCE_RANKS = np.argsort(np.random.default_rng(17).random((BINS, BINS)), axis=1)


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """The ``BANDS`` bucket keys of a non-empty sorted shingle set."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(bins.astype(np.int64), prepend=-1))
    filled = bins[first].astype(np.int64)
    signature = np.zeros(BINS, np.uint64)
    signature[filled] = shingles[first]
    if len(filled) < BINS:
        empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
        signature[empty] = signature[filled[_SOURCE_RANKS[empty][:, filled].argmin(axis=1)]]
    rows = signature.reshape(BANDS, BAND_ROWS)
    return chain_hashes([np.arange(BANDS, dtype=np.uint64), *rows.T]).view(np.int64)


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        sizes, ids, bands = [], [], []
        for text in pdf.pop("body"):
            shingles = shingle_set(text, SHINGLE_WORDS)
            sizes.append(len(shingles))
            ids.append(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64) if len(shingles) else None)
            bands.append(band_hashes(shingles) if len(shingles) else None)
        yield pdf.assign(n_shingles=sizes, set_id=pd.array(ids, "Int64"), bands=bands)


def linked_members(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the position of the first set that it reaches over links of at least ``MIN_PERCENT``."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    starts = np.diff(values, prepend=~values[:1]) != 0
    column = np.cumsum(starts) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.cumsum(np.diff(column, prepend=-1) != 0) - 1
    common = np.zeros((n, n), np.float64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        begin, end = np.searchsorted(column, [low, low + MATRIX_COLUMNS])
        part = np.zeros((n, int(column[end - 1]) - low + 1), np.float32)
        part[owner[begin:end], column[begin:end] - low] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = 100 * common >= MIN_PERCENT * union
    first = np.full(n, -1)
    for i in range(n):
        if first[i] < 0:
            reached = np.zeros(n, bool)
            fresh = np.zeros(n, bool)
            fresh[i] = True
            while fresh.any():
                reached |= fresh
                fresh = linked[fresh].any(axis=0) & ~reached
            first[reached] = i
    return first


def _confirm(pdf: pd.DataFrame) -> pd.DataFrame:
    found = []
    for _, group in pdf.groupby("group", sort=False):
        first = linked_members([shingle_set(text, SHINGLE_WORDS) for text in group["body"]])
        ids = group["set_id"].to_numpy()
        found.append(pd.DataFrame({"a": ids[first], "b": ids}))
    links = pd.concat(found)
    return links[links["a"] != links["b"]]


def near_duplicate_classes(texts: DataFrame) -> DataFrame:
    """``texts``: ``doc_id`` and ``text``; other columns are ignored.

    Returns one row per input row: ``doc_id``, ``text_key`` (a hash of the text), ``n_shingles``,
    ``class_id`` and ``component_id``, the smallest ``doc_id`` that the row's text reaches over links.
    Repeated rows and equal texts share a class. A text without words, or null, is in a class of its
    own and has no ``class_id``. Unlike texts under one ``doc_id`` share a ``component_id`` but no class.
    """
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("body"))
    signed = store_step(
        texts.mapInPandas(_signatures, "doc_id long, text_key long, n_shingles long, set_id long, bands array<long>"),
        "near_duplicates",
    )
    sets = signed.filter("set_id IS NOT NULL").groupBy("set_id").agg(
        # A null id sorts last: it stands for a set only if none of its rows has an id.
        F.min(F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "text_key")).alias("sample"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"),
    )
    members = sets.select("set_id", F.explode("bands").alias("bucket"))
    centres = members.groupBy("bucket").agg(F.min("set_id").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    stars = store_step(
        members.join(centres, "bucket").filter("a <> set_id").select("a", F.col("set_id").alias("b")).distinct(),
        "near_duplicates",
    )
    candidates = min_label_components(stars.select(F.explode(F.array("a", "b")).alias("v")), stars, keys=())
    candidates = candidates.select(F.col("v").alias("set_id"), F.col("label").alias("group"))
    links = store_step(_confirmed_links(texts, sets, candidates), "near_duplicates")
    classes = min_label_components(links.select(F.explode(F.array("a", "b")).alias("v")), links, keys=())
    in_class = sets.select("set_id", "sample.doc_id").join(
        classes.select(F.col("v").alias("set_id"), "label"), "set_id", "left"
    ).withColumn("label", F.coalesce("label", "set_id"))
    smallest = in_class.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return signed.select("doc_id", "text_key", "n_shingles", "set_id").join(
        in_class.join(smallest, "label").select("set_id", F.col("label").alias("class_id"), "component_id"), "set_id", "left"
    ).select("doc_id", "text_key", "n_shingles", "class_id", F.coalesce("component_id", "doc_id").alias("component_id"))


def _confirmed_links(texts: DataFrame, sets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compare the texts of every candidate group on their full sets.

    A large group is cut into blocks, and every pair of blocks is one piece of work. Small
    groups are packed together, so that a piece of work is never tiny.
    """
    members = candidates.join(sets.select("set_id", "sample", "n_shingles"), "set_id")
    sizes = members.groupBy("group").agg(
        F.greatest(
            F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
        ).cast("int").alias("blocks")
    )
    packs = F.lit(max(1, candidates.count() // BLOCK_TEXTS))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    placed = members.join(sizes, "group").select(
        F.col("sample.doc_id").alias("doc_id"), F.col("sample.text_key").alias("text_key"), "set_id", "group", "blocks",
        block.alias("block"),
    )
    # Any number of rows without an id may hold the same text; one of them is enough.
    once = texts.filter("doc_id IS NOT NULL").unionByName(texts.filter("doc_id IS NULL").dropDuplicates(["text_key"]))
    work = join_on(once, placed, ["doc_id", "text_key"]).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    pack = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), packs)).otherwise(F.col("group"))
    return work.select(
        "set_id", "group", "body", pack.alias("pack"), (F.col("blocks") > 1).alias("cut"),
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    ).groupBy("cut", "pack", "low", "high").applyInPandas(_confirm, "a long, b long")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the size of its shingle set, its class of near copies, and whether it is the one to keep."""
    classes = near_duplicate_classes(read_table(spark, base, "documents", ["doc_id", "text"]))
    return classes.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each class, once: the one with the smallest ``doc_id``, then the smallest hash of its text.

    A text without words is only dropped as a repeat of a row with the same ``doc_id``.
    """
    classes = store_step(near_duplicate_classes(docs).select("doc_id", "text_key", "class_id"), "near_duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "text_key")).alias("first")
    kept = classes.filter("class_id IS NOT NULL").groupBy("class_id").agg(first).select("first.doc_id", "first.text_key", F.lit(False).alias("_each"))
    wordless = classes.filter("class_id IS NULL").select("doc_id", "text_key", F.col("doc_id").isNull().alias("_each")).distinct()
    keys = kept.unionByName(wordless).withColumnRenamed("text_key", "_text_key")
    rows = join_on(docs.withColumn("_text_key", F.xxhash64("text")), keys, ["doc_id", "_text_key"])
    own = F.when(F.col("_each"), F.monotonically_increasing_id())
    return rows.withColumn("_own", own).dropDuplicates(["doc_id", "_text_key", "_own"]).select(*docs.columns)
