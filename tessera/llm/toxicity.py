"""Toxicity from the nearest labelled examples by TF-IDF cosine.

Terms are words and their beginnings of 4 to 6 letters, which catches inflected and compound forms. The terms
that toxic examples hold far more often than others are the vocabulary. How many different
marked words a text holds is a term too, as one of them may be there by chance. One pass over the
documents counts those terms in whole texts, and their document frequencies come from all documents.

The examples are kept as an inverted index in blocks of ``BLOCK`` examples. Each block knows the largest weight of each
term, which bounds the cosine of all its examples; a search scores blocks from the highest bound down
and stops when no block can hold a nearer example, so the neighbours are exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.ranking import seeded_draw
from tessera.session import store_step
from tessera.sources.tables import read_table

# Labelled examples that are learned from, at most about this many.
MAX_EXAMPLES = 20_000
PREFIXES = (4, 5, 6)
# The terms for one, two, three, and four or more different marked words, and their count in a text.
AMOUNTS = ("#1", "#2", "#3", "#4")
AMOUNT_COUNT = 8
# A term counts if toxic examples hold it this many standard deviations more often than chance.
MIN_DEVIATIONS = 6.0
MIN_TOXIC_EXAMPLES = 5
NEIGHBOURS = 15
BLOCK = 64
# Votes of the overall share of toxic examples without any term, against a similarity of 1 for a neighbour.
PRIOR_VOTES = 0.5
THRESHOLD = 0.5

_WORDS = re.compile(r"[^\W\d_]+")


def terms_of(word: str) -> list[str]:
    """The word itself, and its beginnings marked by ``*``."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


def _example_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, toxic = Counter(), Counter()
    for pdf in batches:
        for text, label in zip(pdf["text"], pdf["toxic"]):
            terms = {t for word in set(_WORDS.findall((text or "").lower())) for t in terms_of(word)}
            held.update(terms)
            if label:
                toxic.update(terms)
    yield pd.DataFrame(
        {"term": pd.Series(list(held), dtype=object), "held": list(held.values()), "toxic": [toxic[t] for t in held]}
    )


def toxic_terms(examples: DataFrame) -> list[str]:
    """``examples``: ``text`` and ``toxic`` (0 or 1). The terms that mark toxic texts, in order."""
    sizes = examples.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if not sizes["toxic"]:
        return []
    counts = examples.select("text", "toxic").mapInPandas(_example_terms, "term string, held long, toxic long").groupBy("term").agg(
        F.sum("held").alias("held"), F.sum("toxic").alias("toxic")
    )
    chance = F.col("held") / sizes["n"]
    deviation = F.sqrt(sizes["toxic"] * chance * (1 - chance) + 1e-9)
    marked = (F.col("toxic") >= MIN_TOXIC_EXAMPLES) & (F.col("toxic") - sizes["toxic"] * chance >= MIN_DEVIATIONS * deviation)
    # Each term needs toxic examples of its own, so their number is bounded by the examples.
    return sorted(r["term"] for r in counts.filter(marked).select("term").collect())


def term_counts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Adds ``terms`` (positions in the vocabulary) and ``counts`` for the whole ``text``, which is dropped."""
    shared = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    @F.pandas_udf("terms array<int>, counts array<int>")
    def count(column: pd.Series) -> pd.DataFrame:
        vocabulary = shared.value
        begins = {t[:4] for t in vocabulary}
        found = []
        for text in column:
            total: Counter = Counter()
            marked = set()
            for word in _WORDS.findall(text.lower()) if text else ():
                if word[:4] in begins and (known := [vocabulary[t] for t in terms_of(word) if t in vocabulary]):
                    total.update(known)
                    marked.add(word)
            if marked:
                total[vocabulary[AMOUNTS[min(len(marked), len(AMOUNTS)) - 1]]] = AMOUNT_COUNT
            found.append(total)
        return pd.DataFrame({"terms": [list(c) for c in found], "counts": [list(c.values()) for c in found]})

    return docs.withColumn("_found", count("text")).select(*[c for c in docs.columns if c != "text"], "_found.*")


@dataclass(frozen=True)
class ExampleIndex:
    ids: np.ndarray
    toxic: np.ndarray
    idf: np.ndarray
    weights: np.ndarray  # blocks x terms x BLOCK, unit vectors over the terms
    bounds: np.ndarray  # terms x blocks: the largest weight of a term in a block
    prior: float

    def search(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``NEIGHBOURS`` examples with the largest cosine above 0, nearest first, and their cosines."""
        query = np.log1p(counts) * self.idf[terms]
        query /= np.linalg.norm(query)
        bounds = query @ self.bounds[terms]
        best, found = np.empty(0), np.empty(0, int)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= (best[-1] if len(best) == NEIGHBOURS else 0):
                break
            cosines = query @ self.weights[block, terms]
            best = np.append(best, cosines)
            found = np.append(found, block * BLOCK + np.arange(BLOCK))
            order = np.lexsort((found, -best))[:NEIGHBOURS]
            best, found = best[order], found[order]
        near = best > 0
        return found[near], best[near]


def build_index(examples: pd.DataFrame, idf: np.ndarray) -> ExampleIndex:
    """``examples``: ``doc_id``, ``toxic``, ``terms``, ``counts``. Those without terms only set the prior."""
    silent = examples["terms"].map(len) == 0
    prior = float((examples["toxic"][silent].sum() + 1) / (silent.sum() + 20))
    # Sorted by their terms, like examples share blocks and the bounds are tight.
    kept = examples[~silent].assign(_first=lambda e: e["terms"].map(lambda t: tuple(sorted(t)))).sort_values(["_first", "doc_id"])
    blocks = max(1, -(-len(kept) // BLOCK))
    weights = np.zeros((blocks, len(idf), BLOCK), np.float32)
    for i, (terms, counts) in enumerate(zip(kept["terms"], kept["counts"])):
        row = np.log1p(counts) * idf[terms]
        weights[i // BLOCK, terms, i % BLOCK] = row / np.linalg.norm(row)
    pad = blocks * BLOCK - len(kept)
    return ExampleIndex(
        np.append(kept["doc_id"].to_numpy(np.int64), np.full(pad, -1)), np.append(kept["toxic"].to_numpy(float), np.zeros(pad)),
        idf, weights, weights.max(axis=2).T.copy(), prior,
    )


def score_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs``: ``doc_id``, ``text``; ``labels``: ``doc_id``, ``toxic`` (0 or 1), the ones to learn from.

    Returns one row per row of ``docs``: ``doc_id``, ``text_key`` (a hash of the text), ``score`` (0 to 1) and
    ``evidence``, the ``doc_id`` of up to three nearest examples. A text without any term of the vocabulary, an empty or
    a null one gets the share of toxic examples among such texts. Labels that are null are ignored; a document
    that is labelled twice counts as toxic if one label says so.
    """
    labels = labels.dropna(subset=["doc_id", "toxic"])
    share = min(1.0, MAX_EXAMPLES / max(1, labels.count()))
    draw = F.pmod(seeded_draw(23, "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    chosen = labels.filter(draw < share).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(chosen)  # bounded by MAX_EXAMPLES
    terms = [*toxic_terms(docs.select("doc_id", "text").join(chosen, "doc_id")), *AMOUNTS]
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    counted = store_step(term_counts(keyed, terms), "toxicity")
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()
    idf = np.full(len(terms), 1.0)
    total = counted.count()
    for row in held:
        idf[row["term"]] += np.log((total + 1) / (row["n"] + 1))
    index = build_index(counted.join(chosen, "doc_id").dropDuplicates(["doc_id", "text_key"]).toPandas(), idf)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("score double, evidence array<long>")
    def vote(terms: pd.Series, counts: pd.Series) -> pd.DataFrame:
        index = shared.value
        scores, evidence = [], []
        for t, c in zip(terms, counts):
            found, near = index.search(t, c) if len(t) else (np.empty(0, int), np.empty(0))
            votes = near @ index.toxic[found] + PRIOR_VOTES * index.prior
            scores.append(float(votes / (near.sum() + PRIOR_VOTES)))
            evidence.append(index.ids[found[:3]])
        return pd.DataFrame({"score": scores, "evidence": evidence})

    return counted.withColumn("_vote", vote("terms", "counts")).select("doc_id", "text_key", "_vote.*")


def _held_out():
    """A fifth of the documents, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its toxicity score, the decision, and the examples behind it; a fifth is held out of training."""
    labels = read_table(spark, base, "labels", ["doc_id", "toxic"]).filter(~_held_out())
    scored = score_texts(read_table(spark, base, "documents", ["doc_id", "text"]), labels)
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the documents that are scored below ``THRESHOLD``."""
    scored = score_texts(docs, read_table(spark, base, "labels", ["doc_id", "toxic"]).filter(~_held_out()))
    toxic = scored.filter(F.col("score") >= THRESHOLD).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    match = docs["doc_id"].eqNullSafe(toxic["_id"]) & (F.xxhash64(docs["text"]) == toxic["_key"])
    return docs.join(toxic.distinct(), match, "left_anti")
