from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidemark.llm import manifest as m

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, now string, tree string, pos int, size string, hash int, root int"


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def levels_of(nodes):
    """All levels of a tree over ``nodes``, made whole, level by level."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, at):
    """The siblings left and right of node ``at`` and of the nodes above it."""
    steps = []
    for level in levels[:-1]:
        run = at // 8 * 8
        steps.append(("".join(level[run:at]), "".join(level[at + 1:run + 8])))
        at //= 8
    return steps


def leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def expected(rows):
    trees = defaultdict(list)
    for row in rows:
        trees[row.lang].append(row)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    for own in trees.values():
        own.sort(key=lambda r: (r.doc_id, leaf(r, r.text)))
    levels = {n: levels_of([leaf(r, r.text) for r in trees[n]]) for n in names}
    top = levels_of([levels[n][-1][0] for n in names])
    out = []
    for i, name in enumerate(names):
        for at, row in enumerate(trees[name]):
            steps = siblings(levels[name], at) + siblings(top, i)
            folded = leaf(row, row.now)
            for left, right in steps:
                folded = h(left, folded, right)
            out.append((row.doc_id, leaf(row, row.text), levels[name][-1][0], top[-1][0], h(*[a + b for a, b in steps]),
                        folded, folded == top[-1][0]))
    return sorted(out)


@pytest.mark.parametrize("block_levels", [1, 2, 5])
def test_equals_a_tree_made_whole(spark, monkeypatch, block_levels):
    monkeypatch.setattr(m, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(m, "BLOCK", 8 ** block_levels)
    # Made-up rows: languages of 1, 8, 9, 64, 65 and 700 documents, more than eight of them, and nulls.
    sizes = {None: 9, "": 1, "de": 700, "fr": 64, "é": 65, "z": 8, **{f"l{i}": 2 for i in range(5)}}
    rows, k = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            k += 1
            text = (None, "", "Ärger mit A", "x" * 300)[k % 4]
            rows.append((k * 7919 % 10007, None if k % 5 else "s", lang, None if k % 3 else k, text,
                         text.lower() if text and k % 2 else text, "t", 1, "s", 2, 3))
    rows.append(rows[20])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = m.verify(docs, {"text": F.col("now")})
    assert found.columns == m.CHECKED
    assert sorted(map(tuple, found.collect())) == expected(docs.collect())


def test_lone_and_no_documents(spark):
    docs = spark.createDataFrame([(1, None, None, None, "a", "b") + ("t", 1, "s", 2, 3)], SCHEMA)
    row = m.verify(docs).first()
    assert row.verified and row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == h("")
    assert not m.verify(docs, {"text": F.col("now")}).first().verified
    assert m.verify(docs.limit(0)).count() == 0
