import re
from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from tidemark.llm import filter_audit as f

LABELS = "doc_id long, quality int, toxic int, part string"


def fails_of(docs):
    """The letters of the filters that each row (doc_id, text, lang) fails, by comparing all texts."""
    least = {}
    for doc_id, text, _ in docs:
        least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    found = []
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": least[text] < doc_id}
        found.append((doc_id, lang or "", {k for k, v in tests.items() if v}))
    return found


def expected(docs, labels):
    """The audit by applying every order of filters to every document."""
    good = {d for d, q, _, _ in labels if q == 1}
    toxic = {d for d, _, t, _ in labels if t == 1}
    out, shapley = defaultdict(lambda: [0] * 6), defaultdict(int)
    docs = fails_of(docs)
    for part in {p for _, p, _ in docs}:
        own = [(d, fails) for d, p, fails in docs if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                removed = [(d, x) for d, x in left if letter in x]
                left = [(d, x) for d, x in left if letter not in x]
                shapley[part, letter] += len(removed)
                out[part, order, step] = [
                    len(left), len(removed), sum(letter in x for _, x in own) - len(removed), sum(x == {letter} for _, x in own),
                    sum(d in good for d, _ in removed), sum(d in toxic for d, _ in removed)]
    return {(*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_counts_equal_those_of_every_order_applied(spark, odd_docs):
    prose = " ".join(f"word{i}" for i in range(250))
    docs = [tuple(r) for r in odd_docs.select("doc_id", "text", "lang").collect()]
    docs += [(100 + i, (prose + " #" * (i % 3 == 0), prose.upper(), f"{prose} {i}", "same " * 300, "A b")[i % 5],
              ("de", "fr", None, "")[i % 4]) for i in range(60)]
    labels = [(i, i % 2, int(i % 7 == 0), "x") for i in range(0, 160, 2)] + [(102, None, None, None), (None, 1, 1, "y")]
    made = spark.createDataFrame([(*d, 5, "k", 1, "e") for d in docs],
                                 "doc_id long, text string, lang string, mask int, hash string, block int, part string")
    found = f.audit(made, spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r) for r in found} == expected(docs, labels)
    assert len(found) == 3 * 600


def test_empty_tables(spark, no_docs):
    assert f.audit(no_docs, spark.createDataFrame([], LABELS)).count() == 0


def test_sketch_keeps_every_repeated_text_and_clears_most_others(spark):
    hashes = spark.range(20_000).select(F.xxhash64(F.col("id") % 19_000).alias("hash"))
    sketch, blocks = f.count_texts(hashes, 20_000)
    found = f.maybe_repeated(hashes, sketch, blocks)
    assert blocks > 1 and found.distinct().count() < 2000
    repeated = hashes.groupBy("hash").count().where("count > 1")
    assert repeated.count() == 1000 and repeated.join(found, "hash", "left_anti").count() == 0
    # A sketch that is far too small only clears fewer.
    sketch, blocks = f.count_texts(hashes, 0)
    assert repeated.join(f.maybe_repeated(hashes, sketch, blocks), "hash", "left_anti").count() == 0
