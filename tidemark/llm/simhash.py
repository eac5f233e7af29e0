"""Near-duplicate documents by SimHash: a byte-position index with count filtering.

A document's fingerprint has 64 bits: bit i is set if it is set in over half of the XXH64 values of its word
shingles. Two documents are linked if their fingerprints differ in at most ``MAX_BITS`` (4) bits. Such a pair
differs in at most 4 of the 8 bytes, so it has equal bytes in at least 4 positions.

The index lists fingerprints by the bytes they hold at given positions. Lists of a single byte would each hold
1/256 of the corpus, so there is a list for each triple of positions instead; the 20 triples of ``TRIPLES`` are
chosen so that any 4 of the 8 positions include one of them, hence every linked pair meets in a list. Within a
list, a pair's equal bytes are counted; pairs with at least 4 are verified bit by bit.

Only distinct fingerprints enter the index, and a list gives the links of a spanning forest instead of all
pairs, so thousands of copies cost thousands of rows. A list over ``DENSE`` entries is not compared pairwise:
two fingerprints differ in at most 4 bits exactly if some value is within 2 bits of both, so each member is
listed under all values within 2 bits and linked to the least member there. That grows in proportion to the
members and is exact too.

Defined results: a null or empty text has no words and the fingerprint zero, which is linked like any other.
Rows that repeat a ``doc_id`` each keep a row. Other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import reuse
from tidemark.llm.components import connected_components
from tidemark.llm.tables import join_spread, read_table, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
DENSE = 16_384
# Positions fall into the thirds 0-2, 3-5 and 6-7. Of any 4 positions, 3 lie in one third, or 2 lie in one and 1 in
# the next: the triples of either kind.
THIRDS = ((0, 1, 2), (3, 4, 5), (6, 7))
TRIPLES = [t for third in THIRDS for t in combinations(third, 3)] + [
    (*pair, one) for i, third in enumerate(THIRDS) for pair in combinations(third, 2) for one in THIRDS[(i + 1) % 3]]
# Shingles whose bits are unpacked at once: bounds the memory that a very long text takes.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer. Words are separated by ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                          for i in range(last)), "<u8", last)
    ones = np.zeros(64, np.int64)
    for i in range(0, last, CHUNK):
        part = hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and ``bits``, the fingerprint as a long, of every document."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", bits("text").alias("bits"))


def _forest(keys: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links between entries with equal keys (which adjoin each other) that join all that are linked."""
    n = len(keys)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[first, n])
    start, end = np.repeat(first, sizes), np.repeat(first + sizes, sizes)
    root = np.arange(n)
    at = np.arange(n)
    bits = bits.view(np.uint64)
    left, right = [], []
    for step in range(1, int(sizes.max(initial=0))):
        at = at[at + step < end[at]]
        at_open = at[root[at] != root[at + step]]
        differ = bits[at_open] ^ bits[at_open + step]
        equal_bytes = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        candidates = np.flatnonzero(equal_bytes >= 8 - max_bits)
        near = at_open[candidates[np.bitwise_count(differ[candidates]) <= max_bits]]
        for a in near.tolist():
            b = a + step
            if root[a] != root[b]:
                left.append(a)
                right.append(b)
                group = root[start[a]:end[a]]
                group[group == root[b]] = root[a]
    return left, right


def _link_lists(max_bits: int, dense: int):
    """Reads entries in the order of their lists; gives links, and the members of dense lists with a null partner."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(a, b):
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        held_keys, held_bits = np.empty(0, np.int64), np.empty(0, np.int64)
        dense_key = None
        for batch in batches:
            keys = np.concatenate([held_keys, batch.column(0).to_numpy()])
            bits = np.concatenate([held_bits, batch.column(1).to_numpy()])
            if not len(keys):
                continue
            if dense_key is not None:
                go_on = int(np.searchsorted(keys != dense_key, True))
                if go_on:
                    yield out(bits[:go_on], [None] * go_on)
                keys, bits = keys[go_on:], bits[go_on:]
                if not len(keys):
                    held_keys, held_bits = keys, bits
                    continue
                dense_key = None
            cut = int(np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])[-1])
            if len(keys) - cut > dense:
                dense_key = keys[cut]
                yield out(bits[cut:], [None] * (len(keys) - cut))
                held_keys, held_bits = keys[:0], bits[:0]
            else:
                held_keys, held_bits = keys[cut:], bits[cut:]
            yield from links(keys[:cut], bits[:cut], out)
        yield from links(held_keys, held_bits, out)

    def links(keys, bits, out):
        sizes = np.diff(np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])) if len(keys) else keys
        size = np.repeat(sizes, sizes)
        many = bits[size > dense]
        if len(many):
            yield out(many, [None] * len(many))
        few = (size > 1) & (size <= dense)
        keys, bits = keys[few], bits[few]
        if len(keys):
            a, b = _forest(keys, bits, max_bits)
            if a:
                yield out(bits[a], bits[b])

    return run


def _dense_links(bits: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints by the values within half of ``max_bits`` of each."""
    places = range(64)
    flips = [sum(1 << p for p in c) for n in range(max_bits // 2 + 1) for c in combinations(places, n)]
    signed = [f - (1 << 64) if f >> 63 else f for f in flips]
    between = bits.select("a", F.explode(F.array(*map(F.lit, signed))).alias("flip")) \
        .select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("middle"))
    return between.select("a", F.min("a").over(Window.partitionBy("middle")).alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    dense: int = DENSE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id: the smallest doc_id that links lead to, itself included.

    ``max_bits`` is 4 at most, and even, as the positions that the index lists follow from it.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    spark = docs.sparkSession
    prints = reuse(spark, fingerprints(docs, shingle_words))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("least"), F.count("*").alias("held"))

    def mask(positions):
        value = sum(0xFF << (8 * p) for p in positions)
        return F.lit(value - (1 << 64) if value >> 63 else value)

    lists = distinct.select("bits", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(mask(t))) for i, t in enumerate(TRIPLES)])).alias("key"))
    found = reuse(spark, lists.select("key", "bits").repartition("key").sortWithinPartitions("key")
                  .mapInArrow(_link_lists(max_bits, dense), "a long, b long"))
    links = found.where("b is not null")
    crowded = found.where("b is null").select("a").distinct()
    if not crowded.isEmpty():
        links = links.union(_dense_links(crowded, max_bits))
    groups = connected_components(links).withColumnRenamed("node", "bits")
    named = stored(spark, groups.join(distinct.drop("held"), "bits"), "simhash_members")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("held"))
    named = join_spread(named.select("bits", "component"), least, "component", "bits").select("bits", "component_id")
    groups = distinct.join(named, "bits", "left").select("bits", "held", F.coalesce("component_id", "least").alias("component_id"))
    return join_spread(prints, stored(spark, groups, "simhash_groups"), "bits", "doc_id") \
        .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document of a tables folder."""
    return near_duplicates(read_table(spark, tables, "documents"))


def keep_one_of_each(docs: DataFrame, **parameters) -> DataFrame:
    """The documents whose doc_id is the smallest of their near-duplicate group, with all their columns."""
    spark = docs.sparkSession
    copies = near_duplicates(docs, **parameters).where("doc_id <> component_id").select("doc_id")
    return docs.join(stored(spark, copies, "simhash_copies"), "doc_id", "left_anti")
