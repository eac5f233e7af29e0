import random
import re

import numpy as np
import pytest
import xxhash

from tidemark.llm import simhash
from tidemark.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """The smallest id reachable over pairs of at most 4 differing bits, by comparing all pairs."""
    group = {i: i for i in prints}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 4:
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {i: top(i) for i in prints}


def test_fingerprints_of_odd_texts(odd_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] for r in found)
    assert {r.doc_id: r.component_id for r in found} == components(prints)


@pytest.mark.parametrize("dense", [simhash.DENSE, 3])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, dense):
    draw = random.Random(1)
    base = [draw.getrandbits(64) for _ in range(40)]
    prints = [b for b in base]
    for b in base[:12]:
        for _ in range(8):
            b ^= sum(1 << p for p in draw.sample(range(64), draw.choice([1, 3, 4, 5])))
            prints.append(b)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, shingle_words: docs)
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, bits long"), dense=dense).collect()
    assert {r.doc_id: r.component_id for r in found} == components(dict(enumerate(prints)))


def test_lists_that_cross_batches():
    import pyarrow as pa
    keys = np.repeat([1, 2, 3, 4], [2, 7, 1, 3]).astype(np.int64)
    bits = np.arange(13, dtype=np.int64)
    batches = [pa.RecordBatch.from_arrays([pa.array(keys[i:i + 3]), pa.array(bits[i:i + 3])], ["key", "bits"])
               for i in range(0, 13, 3)]
    rows = [r for b in simhash._link_lists(4, 5)(iter(batches)) for r in b.to_pylist()]
    assert sorted(r["a"] for r in rows if r["b"] is None) == list(range(2, 9))
    assert {x for r in rows if r["b"] is not None for x in r.values()} == {0, 1, 10, 11, 12}


def test_keep_one_of_each(odd_docs, no_docs):
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {0, 3, 4, 5, 8} <= {r.doc_id for r in kept.collect()} <= {0, 3, 4, 5, 7, 8, 9}
    assert simhash.keep_one_of_each(no_docs).count() == 0


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 101), (101, 100)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_components_with_crowded_nodes(spark):
    # Two stars, whose centres are their smallest and their largest node, and a link between two of their points.
    links = [(0, i) for i in range(1, 3000)] + [(9999, i) for i in range(5000, 8000)] + [(20_000, 20_001)]
    for bridge in ([], [(2999, 7999)]):
        found = connected_components(spark.createDataFrame(links + bridge, "a long, b long"), crowd=100).collect()
        expected = {i: 0 for i in range(3000)} | {i: 0 if bridge else 5000 for i in [*range(5000, 8000), 9999]} | {20_000: 20_000, 20_001: 20_000}
        assert len(found) == len(expected) and {r.node: r.component for r in found} == expected
