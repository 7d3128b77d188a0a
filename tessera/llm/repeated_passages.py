"""Remove passages that an earlier document already holds, by content-defined chunking.

A gear hash rolls over the bytes of each text. A chunk ends at a word end where the hash of the
last ``GEAR_BYTES`` bytes has ``CUT_BITS`` zero bits, so chunks depend only on nearby text: an
insertion changes the chunks around it and no others. Chunks are a few words long, and common ones
repeat by chance, the more so the larger the corpus. So the unit that is looked up is a passage: the chunks from
one cut on, up to the first cut that makes at least ``MIN_WORDS`` words. Passages are deduplicated by digest: the
document with the smallest ``doc_id`` keeps a passage, and later documents lose it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

GEAR_BYTES = 16
# One word end in 2 ** CUT_BITS ends a chunk.
CUT_BITS = 2
MIN_WORDS = 25

_GEAR = np.random.default_rng(29).integers(0, 2**64, 256, np.uint64)
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


def chunk_ends(text: bytes) -> np.ndarray:
    """End of every chunk; a chunk starts where the one before ends, and holds its trailing white space."""
    data = np.frombuffer(text, np.uint8)
    rolled, width = _GEAR[data], 1
    while width < GEAR_BYTES:
        longer = rolled.copy()
        longer[width:] += rolled[:-width] << np.uint64(width)
        rolled, width = longer, 2 * width
    space = _SPACE[data]
    word_end = space[1:] & ~space[:-1]
    cut = np.flatnonzero(word_end & (rolled[:-1] >> np.uint64(64 - CUT_BITS) == 0)) + 1
    # The white space after the word belongs to the chunk.
    starts = np.flatnonzero(~space)
    ends = starts[np.minimum(np.searchsorted(starts, cut), len(starts) - 1)] if len(starts) else cut[:0]
    ends = np.unique(ends[ends >= cut])
    return np.append(ends, len(data))


def passages(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the passage that begins at every cut; the last cuts have too few words behind them."""
    data = np.frombuffer(text, np.uint8)
    bounds = np.append(0, chunk_ends(text))
    space = _SPACE[data]
    word_starts = np.flatnonzero(~space & np.append(True, space[:-1])) if len(data) else bounds[:0]
    words_before = np.searchsorted(word_starts, bounds)
    last = np.searchsorted(words_before, words_before + MIN_WORDS)
    full = last < len(bounds)
    return bounds[full], bounds[last[full]]


def passage_digests(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    pieces = (text[a:b].strip() for a, b in zip(starts.tolist(), ends.tolist()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(ends)).view(np.int64)


def repeated_spans(text: bytes, repeated: np.ndarray) -> list[tuple[int, int]]:
    """Byte spans covered by the passages whose digests are in ``repeated``."""
    starts, ends = passages(text)
    spans: list[tuple[int, int]] = []
    known = np.isin(passage_digests(text, starts, ends), repeated)
    for a, b in zip(starts[known].tolist(), ends[known].tolist()):
        if spans and a <= spans[-1][1]:
            a = spans.pop()[0]
        spans.append((a, b))
    return spans


def _passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        digests = [np.unique(passage_digests(text, *passages(text))) if text else None for text in pdf["body"]]
        yield pd.DataFrame({"doc_id": pdf["doc_id"], "digests": digests})


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        others, texts, digests = batch.columns
        bodies, removed = [], []
        for text, repeated in zip(texts, digests):
            text = text.as_py()
            spans = repeated_spans(text, repeated.values.to_numpy()) if text and repeated.is_valid else []
            removed.append([{"start": a, "end": b} for a, b in spans])
            for a, b in reversed(spans):
                text = text[:a] + text[b:]
            bodies.append(text)
        columns = [others, pa.array(bodies, pa.binary()), pa.array(removed, spans_type)]
        yield pa.RecordBatch.from_arrays(columns, ["others", "body", "removed"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs``: ``doc_id``, ``text`` and any other columns, which are kept.

    Returns the same rows and columns, with ``text`` shortened, and ``removed``: the byte spans of the
    old text that are gone. Texts without such passages, null and empty texts stay as they are.
    Rows with the same ``doc_id`` count as one document, and repeats inside a document stay. A
    document whose whole text is repeated stays with what is left, which may be empty.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("body"))
    found = texts.mapInPandas(_passages, "doc_id long, digests array<long>").select(
        "doc_id", F.explode("digests").alias("digest")
    )
    owners = found.groupBy("digest").agg(F.min("doc_id").alias("owner"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    repeated = (
        found.join(owners, "digest").filter("doc_id > owner")
        .groupBy(F.col("doc_id").alias("_repeats_id")).agg(F.collect_set("digest").alias("_repeats"))
    )
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    rows = docs.select("doc_id", others.alias("others"), F.col("text").cast("binary").alias("body")).join(
        repeated, F.col("doc_id") == F.col("_repeats_id"), "left"
    ).select("others", "body", F.col("_repeats").alias("repeated"))
    kind = rows.schema["others"].dataType.simpleString()
    cleaned = rows.mapInArrow(
        _without_repeats, f"others {kind}, body binary, removed array<struct<start:long,end:long>>"
    )
    text = F.col("body").cast("string")
    return cleaned.select(
        *[text.alias("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns], "removed"
    )


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its text without passages of earlier documents, and how much was removed."""
    cleaned = remove_repeated_passages(read_table(spark, base, "documents", ["doc_id", "text"]))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select("doc_id", "text", gone.alias("removed_bytes"), F.col("removed").alias("removed_spans"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Shorten the texts and bring ``n_chars`` up to date."""
    cleaned = remove_repeated_passages(docs).drop("removed")
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)
