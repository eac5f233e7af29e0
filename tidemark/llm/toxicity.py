"""Severity of toxic language: cumulative-link ordinal regression on sparse text features.

Severity has grades 0 (clean) to K. One weight a feature is shared by all grades, and each grade k from 1 on has a
threshold, in rising order: P(grade >= k) = sigmoid(sum of the weights of a document's features - threshold k). The
expected severity is the sum of these probabilities over k. A document is toxic from the severity on that tells the
fitted documents apart best, by the harmonic mean of precision and recall. Features are the distinct words of a text and their
first ``STEM`` letters, in lower case; only those whose share of toxic documents stands out enter the fit, and an L1
penalty leaves most of these without weight.

Labels that say only whether a document is toxic are graded first: toxic documents get grade 1, 2 or 3 by how many of
the standing-out features they hold, cut at the thirds of the toxic documents.

The model is fitted on about ``SAMPLE`` (12,000) labelled documents, drawn by a hash of the doc_id; every document is
scored on its whole text.

Defined results: a null or empty text is clean, with severity 0. Labels that are null or have no document are left
out; without labelled toxic documents everything is clean. Repeated rows each keep a row. Other columns are ignored.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, stored

SAMPLE = 12_000
STEM = 4
# A feature enters the fit if it is in so many documents at least, and so many standard errors above chance.
LEAST_DOCS = 4
LEAST_Z = 4.0
MOST_FEATURES = 4_000
L1 = 1e-4
STEPS = 400
WORD = re.compile(r"\w+")


def features(text: str | None) -> set[str]:
    """The distinct words of a text, and with an asterisk the stems of those that are longer."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit(rows: list[np.ndarray], grades: np.ndarray, size: int, l1: float = L1,
        steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Weights of ``size`` features and the thresholds of grades 1 to K, by proximal AdaGrad over all rows.

    ``rows`` holds the feature numbers of each document.
    """
    top = int(grades.max())
    doc, feature = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows).astype(np.int64)
    weights, seen = np.zeros(size), np.full(size, 1e-8)
    shares = np.array([(grades >= k).mean() for k in range(1, top + 1)])
    cuts, cuts_seen = np.log((1 - shares) / shares), np.full(top, 1e-8)
    at = np.arange(len(rows))
    for _ in range(steps):
        value = np.bincount(doc, weights[feature], len(rows))
        # reach[:, k]: probability of grade k or more; the columns for 0 and K + 1 are certain.
        reach = np.hstack([np.ones((len(rows), 1)), sigmoid(value[:, None] - cuts), np.zeros((len(rows), 1))])
        low, high = reach[at, grades], reach[at, grades + 1]
        likely = np.maximum(low - high, 1e-12)
        slope = np.bincount(feature, (low + high - 1)[doc], size) / len(rows)
        cut_slope = np.zeros(top + 2)
        np.add.at(cut_slope, grades, low * (1 - low) / likely / len(rows))
        np.add.at(cut_slope, grades + 1, -high * (1 - high) / likely / len(rows))
        seen += slope ** 2
        cuts_seen += cut_slope[1:-1] ** 2
        rate = 0.5 / np.sqrt(seen)
        weights -= rate * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * l1, 0)
        cuts = np.maximum.accumulate(cuts - 0.1 / np.sqrt(cuts_seen) * cut_slope[1:-1])
    return weights, cuts


def grade_by_features(marks: np.ndarray) -> np.ndarray:
    """Grades 1 to 3 for toxic documents by their number of standing-out features."""
    return 1 + (marks > np.quantile(marks, 1 / 3)).astype(int) + (marks > np.quantile(marks, 2 / 3))


def best_cut(severity: np.ndarray, toxic: np.ndarray) -> float:
    """The severity from which on documents count as toxic: midway between the values where F1 is greatest."""
    values, ordered = np.unique(severity), np.sort(severity)
    caught = toxic.sum() - np.searchsorted(np.sort(severity[toxic]), values)
    flagged = len(severity) - np.searchsorted(ordered, values)
    best = int(np.argmax(2 * caught / (flagged + toxic.sum())))
    return float((values[best] + values[max(0, best - 1)]) / 2)


class SeverityModel:
    def __init__(self, weights: dict[str, float], cuts: np.ndarray, toxic_from: float):
        self.weights, self.cuts, self.toxic_from = weights, cuts, toxic_from
        self.names = frozenset(weights)

    def severity(self, text: str | None) -> np.ndarray:
        """P(grade >= k) for k from 1 on."""
        return sigmoid(sum(self.weights[f] for f in sorted(self.names & features(text))) - self.cuts)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SeverityModel | None:
    """A model from documents and their labels (doc_id, toxic); None if none of them is toxic, or all are."""
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = sample / max(sample, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    chosen = stored(docs.sparkSession, chosen, "toxicity_labels")

    @F.pandas_udf("array<string>")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(features(t)), na_action=None)

    found = stored(docs.sparkSession, docs.select("doc_id", "text").join(chosen, "doc_id")
                   .select("toxic", terms.asNondeterministic()("text").alias("terms")), "toxicity_terms")
    totals = found.agg(F.count("*"), F.sum("toxic")).first()
    n, toxic = totals[0], totals[1] or 0
    if not 0 < toxic < n:
        return None
    rate = toxic / n
    z = (F.sum("toxic") - F.count("*") * rate) / F.sqrt(F.count("*") * rate * (1 - rate))
    kept = (found.select("toxic", F.explode("terms").alias("term")).groupBy("term")
            .agg(F.count("*").alias("docs"), z.alias("z")).where((F.col("docs") >= LEAST_DOCS) & (F.col("z") >= LEAST_Z))
            .orderBy(F.desc("z"), "term").limit(MOST_FEATURES).collect())
    if not kept:
        return None
    names = {r.term: i for i, r in enumerate(sorted(kept, key=lambda r: r.term))}
    known = F.array(*map(F.lit, names))
    rows = found.select("toxic", F.sort_array(F.array_intersect("terms", known)).alias("terms")) \
        .orderBy("toxic", F.concat_ws(" ", "terms")).collect()
    x = [np.array([names[t] for t in r.terms], np.int64) for r in rows]
    grades = np.array([r.toxic for r in rows])
    grades[grades > 0] = grade_by_features(np.array([len(v) for v, r in zip(x, rows) if r.toxic]))
    weights, cuts = fit(x, np.unique(grades, return_inverse=True)[1], len(names))
    severity = sigmoid(np.array([weights[v].sum() for v in x])[:, None] - cuts).sum(axis=1)
    return SeverityModel({t: float(weights[i]) for t, i in names.items() if weights[i]}, cuts, best_cut(severity, grades > 0))


def score(docs: DataFrame, model: SeverityModel | None) -> DataFrame:
    """doc_id, severity (the expected grade), toxic, and the most likely grade: 0 if and only if it isn't toxic."""

    def one(text: str | None) -> tuple[float, int, bool]:
        if not model or not text:
            return 0.0, 0, False
        reach = model.severity(text)
        toxic = bool(reach.sum() >= model.toxic_from)
        return float(reach.sum()), max(1, int((reach >= 0.5).sum())) if toxic else 0, toxic

    @F.pandas_udf("severity double, grade int, toxic boolean")
    def severities(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(t) for t in texts], columns=["severity", "grade", "toxic"])

    return docs.select("doc_id", severities.asNondeterministic()("text").alias("found")).select("doc_id", "found.*")


def document_severity(spark: SparkSession, tables: str) -> DataFrame:
    """The severity of every document of a tables folder, learnt from its labels."""
    docs = read_table(spark, tables, "documents")
    return score(docs, train(docs, read_table(spark, tables, "labels")))
