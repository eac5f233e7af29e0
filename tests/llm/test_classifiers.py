"""Language and toxicity models, on made-up texts: held-out accuracy and odd input."""

import random

import numpy as np
import pytest

from tidemark.llm import language_id, toxicity

# Made-up insults and syllables; the words mean nothing.
INSULTS = ["grobnik", "zundelhead", "moffling"]
SYLLABLES = {"aa": ["ka", "lo", "mi", "ne"], "bb": ["schr", "und", "eit", "org"], "cc": ["eau", "que", "oir", "ment"]}


def sentence(draw, syllables, n):
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    draw = random.Random(5)
    rows = []
    for i in range(900):
        lang = draw.choice(list(SYLLABLES))
        words = sentence(draw, SYLLABLES[lang], draw.randint(15, 60)).split()
        toxic = i % 6 == 0
        for _ in range(draw.randint(1, 6) * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
        rows.append((i, " ".join(words), lang, int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")


def test_language_accuracy(labelled, odd_docs, no_docs):
    model = language_id.train(labelled.drop("toxic"))
    rows = language_id.predict(labelled, model).join(labelled, "doc_id").where("held_out").collect()
    assert len(rows) > 200 and sum(r.lang_pred == r.lang for r in rows) > 0.98 * len(rows)
    assert 0 < np.mean(model.weights != 0) < 0.5
    found = {r.doc_id: r for r in language_id.predict(odd_docs, model).collect()}
    assert len(found) == 10 and {i for i, r in found.items() if r.lang_pred == "und"} == {0, 1, 2, 3}
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.train(no_docs)
    assert {r.lang_pred for r in language_id.predict(labelled.limit(3), nothing).collect()} == {"und"}


def test_long_texts_are_counted_in_chunks(monkeypatch):
    text = "abcde fghij " * 40
    whole = language_id.ngram_counts(text)
    monkeypatch.setattr(language_id, "CHUNK", 7)
    assert (language_id.ngram_counts(text) == whole).all() and whole.sum() == 3 * len(text) - 3


def test_severity(labelled, odd_docs, no_docs):
    fold = labelled.where("doc_id % 5 <> 1")
    model = toxicity.train(labelled, fold.select("doc_id", "toxic"))
    rows = toxicity.score(labelled, model).join(labelled.select("doc_id", "text", labelled.toxic.alias("label")), "doc_id") \
        .where("doc_id % 5 = 1").collect()
    assert sum(r.toxic == bool(r.label) for r in rows) >= 0.98 * len(rows)
    marks = [sum(w in INSULTS for w in r.text.split()) for r in rows]
    assert np.corrcoef(marks, [r.severity for r in rows])[0, 1] > 0.8
    assert (np.diff(model.cuts) >= 0).all()
    found = {r.doc_id: r for r in toxicity.score(odd_docs, model).collect()}
    assert len(found) == 10 and found[0].severity == 0 and not found[1].toxic
    assert toxicity.train(labelled, fold.select("doc_id", "toxic").where("toxic = 0")) is None
    assert toxicity.score(no_docs, None).count() == 0


def test_text_without_a_letter_has_no_language():
    model = language_id.LanguageModel(["de"], np.ones(language_id.BUCKETS), np.ones((language_id.BUCKETS, 1)), 1.0)
    assert model.predict("\u00bd \u00b2 \u2460 12_3") == ("und", 0.0)
    assert model.predict("\u00bd \u00b2 a")[0] == "de"
