"""Language identification with multinomial naive Bayes over hashed character n-grams.

Counts are summed in Spark from at most ``MAX_TEXTS`` texts of each language. The model is one matrix of log
probabilities, ``FEATURES`` rows by one column for each language, broadcast to the tasks. A text's
scores are the sum of the rows of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.ranking import seeded_draw
from tessera.sources.tables import read_table

SIZES = (1, 2, 3)
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
MAX_TEXTS = 20_000
SMOOTHING = 0.5
UNKNOWN = "und"
# Characters scored at once, so that memory doesn't grow with the longest text.
CHUNK_CHARS = 1 << 18

_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray  # features x languages
    log_priors: np.ndarray


def ngram_features(text: str) -> Iterator[np.ndarray]:
    """Hashed 1- to 3-character features of the whole lower-cased text, in pieces; the ends count as spaces."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, len(codes), CHUNK_CHARS):
        for size in SIZES:
            part = codes[start : start + CHUNK_CHARS + size - 1]
            n = len(part) - size + 1
            if n > 0:
                mixed = np.full(n, size, np.uint32)
                for k in range(size):
                    mixed = (mixed ^ part[k : k + n]) * _FACTORS[k]
                    mixed ^= mixed >> np.uint32(15)
                yield mixed >> np.uint32(32 - FEATURE_BITS)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for pdf in batches:
        for text, lang in zip(pdf["text"], pdf["lang"]):
            total = counts.setdefault(lang, np.zeros(FEATURES, np.int64))
            for features in ngram_features(text):
                total += np.bincount(features, minlength=FEATURES)
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"lang": np.full(len(seen), lang, object), "feature": seen, "n": total[seen]}).astype({"lang": object})


def train(texts: DataFrame) -> LanguageModel:
    """``texts``: ``doc_id``, ``text``, ``lang``. Rows with a null in any of them teach nothing."""
    texts = texts.select("doc_id", "text", "lang").dropna()
    sizes = {r["lang"]: r["n"] for r in texts.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, MAX_TEXTS / sizes[lang]))])
    draw = F.pmod(seeded_draw(5, "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    sample = texts.filter(draw < share[F.col("lang")]).select("text", "lang")
    counted = sample.mapInPandas(_count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    rows = counted.toPandas()  # at most FEATURES rows for each language
    matrix = np.full((FEATURES, len(languages)), SMOOTHING)
    matrix[rows["feature"], np.searchsorted(languages, rows["lang"])] += rows["n"]
    totals = np.array([sizes[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=0)).astype(np.float32), np.log(totals / totals.sum()))


def predict(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """``texts``: ``text`` and any other columns, but for ``lang_pred`` and ``score``, which are added.

    ``score`` is the posterior probability of the predicted language. A text that is null or has no letter
    is ``und`` with score 0, as is every text when no language was learned.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def classify(column: pd.Series) -> pd.DataFrame:
        model = shared.value
        names, scores = [], []
        for text in column:
            if text is None or not model.languages:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            logs = model.log_priors.copy()
            for features in ngram_features(text):
                logs += model.log_probabilities[features].sum(axis=0, dtype=np.float64)
            best = int(logs.argmax())
            names.append(model.languages[best])
            scores.append(float(1.0 / np.exp(logs - logs[best]).sum()))
        return pd.DataFrame({"lang_pred": pd.Series(names, dtype=object), "score": scores})

    lettered: Column = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return texts.withColumn("_found", classify(lettered)).select(*texts.columns, "_found.*")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the language predicted from its text; a third of the documents is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_table(spark, base, "documents", ["doc_id", "text", "lang"]).withColumn("held_out", held_out)
    model = train(docs.filter(~F.col("held_out")))
    return predict(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
