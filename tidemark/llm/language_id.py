"""Language of documents: sparse multinomial logistic regression on TF-IDF weights of character n-grams.

Runs of 1 to 3 characters of the lower-cased text are hashed into ``BUCKETS``; a bucket counts as log(1 + count)
times its inverse document frequency, and a document's values are scaled to length 1. The weights are learnt by
follow-the-regularised-leader with elastic-net penalties, which leave buckets that tell nothing at exactly 0. A
temperature, fitted on documents kept out of that, then scales the scores so that probabilities match how often
predictions are right.

Only documents outside the held-out fold (CRC-32 of the doc_id as text, modulo 3, is 1) with a language are learnt
from. Document frequencies cover all of them; the weights are fitted on about ``SAMPLE`` (700) documents a language,
drawn by a hash of the doc_id. A prediction uses the text alone.

Defined results: ``und`` with score 0 if the text is null or has no letter, or if there is nothing to learn from.
Repeated rows each keep a row. Other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table

BUCKETS = 1 << 14
SAMPLE = 700
EPOCHS = 3
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.02, 0.001
UNKNOWN = "und"
# Characters hashed at once: bounds the memory that a very long text takes.
CHUNK = 1 << 20
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def ngram_counts(text: str) -> np.ndarray:
    """How many 1- to 3-character runs of the text fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    text = text.lower()
    for at in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[max(0, at - 2):at + CHUNK].encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        new = min(at, 2)
        run = np.zeros(len(codes), np.uint64)
        for n in range(3):
            if len(codes) <= n:
                break
            run = (run[:len(codes) - n] + codes[n:]) * MIX[n]
            # Runs that end in the overlap were counted with the chunk before.
            counts += np.bincount((run[max(0, new - n):] >> shift).astype(np.int64), minlength=BUCKETS)
    return counts


def vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and their TF-IDF values, scaled to length 1."""
    counts = ngram_counts(text)
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at]) * idf[at]
    return at, values / max(np.sqrt((values ** 2).sum()), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(vectors: list[tuple[np.ndarray, np.ndarray]], classes: list[int], n_classes: int) -> np.ndarray:
    """Weights (buckets by classes) by follow-the-regularised-leader, one document at a time."""
    z, n = np.zeros((BUCKETS, n_classes)), np.zeros((BUCKETS, n_classes))

    def weights(z, n):
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((SMOOTHING + np.sqrt(n)) / RATE + L2))

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(vectors)).tolist():
            at, values = vectors[i]
            own = weights(z[at], n[at])
            error = softmax(values @ own)
            error[classes[i]] -= 1
            slope = values[:, None] * error
            z[at] += slope - (np.sqrt(n[at] + slope ** 2) - np.sqrt(n[at])) / RATE * own
            n[at] += slope ** 2
    return weights(z, n)


def temperature(scores: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of scores that makes the right classes most likely."""
    choices = np.geomspace(0.01, 10, 121)
    at = np.arange(len(classes))
    return float(min(choices, key=lambda t: -np.log(np.maximum(softmax(scores / t)[at, classes], 1e-12)).sum()))


def _idf(texts: DataFrame) -> np.ndarray:
    """Inverse document frequencies over all texts; each task counts its own, and the counts are added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, total = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                docs += ngram_counts(text.as_py()) > 0
                total += 1
        at = np.flatnonzero(docs)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(docs[at], total))], ["at", "docs"])

    docs, total = np.zeros(BUCKETS), 0
    for at, n in texts.mapInArrow(count, "at long, docs long").groupBy("at").agg(F.sum("docs")).collect():
        if at < 0:
            total = n
        else:
            docs[at] = n
    return np.log((1 + total) / (1 + docs)) + 0.1


class LanguageModel:
    def __init__(self, languages: list[str], idf: np.ndarray, weights: np.ndarray, divisor: float):
        self.languages, self.idf, self.weights, self.divisor = languages, idf, weights.astype(np.float32), divisor

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        at, values = vector(text, self.idf)
        likely = softmax(values @ self.weights[at] / self.divisor)
        return self.languages[int(likely.argmax())], float(likely.max())


def is_held_out(doc_id) -> F.Column:
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """A model from all documents (text, lang) outside the held-out fold."""
    docs = docs.select("doc_id", "text", "lang").where(~is_held_out("doc_id") & F.col("lang").isNotNull()
                                                       & F.col("text").isNotNull())
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.ones(BUCKETS), np.zeros((BUCKETS, 1)), 1.0)
    idf = _idf(docs.select("text"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1_000_000, sample * 1_000_000 // n))])

    @F.pandas_udf("at array<int>, tf array<float>")
    def vectors(texts: pd.Series) -> pd.DataFrame:
        found = [vector(t, idf) for t in texts]
        return pd.DataFrame({"at": [a for a, _ in found], "tf": [v for _, v in found]})

    rows = docs.where(draw < shares[F.col("lang")]).select("doc_id", "lang", vectors.asNondeterministic()("text").alias("v")) \
        .select("doc_id", "lang", "v.*").orderBy("doc_id").collect()
    languages = sorted(sizes)
    classes = [languages.index(r.lang) for r in rows]
    found = [(np.array(r.at, np.int64), np.array(r.tf)) for r in rows]
    # Every fifth document is kept out of the weights, for the temperature.
    fitted = [i for i in range(len(rows)) if i % 5 != 4]
    weights = fit([found[i] for i in fitted], [classes[i] for i in fitted], len(languages))
    rest = [i for i in range(len(rows)) if i % 5 == 4]
    scores = np.array([found[i][1] @ weights[found[i][0]] for i in rest])
    divisor = temperature(scores, np.array([classes[i] for i in rest])) if rest else 1.0
    return LanguageModel(languages, idf, weights, divisor)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document."""

    @F.pandas_udf("lang_pred string, score double")
    def languages(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select("doc_id", is_held_out("doc_id").alias("held_out"), languages.asNondeterministic()("text").alias("found")) \
        .select("doc_id", "held_out", "found.*")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document of a tables folder, learnt from its languages outside the fold."""
    docs = read_table(spark, tables, "documents")
    return predict(docs, train(docs))
