"""Benchmark passages in documents, found with up to a number of edits: pigeonhole pieces and Myers' distance.

Each benchmark text may occur with up to ``ERROR_RATE`` edits a character (inserted, deleted or replaced
characters). A text with a budget of k edits is cut into k + 1 pieces: k edits leave at least one piece whole, so
exact hits of pieces, found in one pass over a document, lead to every occurrence. The text is then compared with
the stretch around the hit by Myers' bit-parallel algorithm, which gives the least edit distance to any part of it.
Texts of under ``SHORT_CHARS`` characters would come near other wording by chance, so they are found only without
edits and as whole words.

Texts are compared in lower case with white space collapsed to single spaces. The benchmark is read in blocks of
``BLOCK_CHARS`` characters at most. Each block is searched for in all documents, and what it finds is stored, before
the next one is read; so a larger benchmark takes more passes, not more memory, in the driver as in the executors.

Defined results: null and blank benchmark texts are left out; a text of one common word is found wherever that word
stands. Null or empty documents hold nothing. Repeated rows of either table count as one. Other
columns are ignored by the search and kept by the filter. Empty tables give no hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import job_dir
from tidemark.llm.tables import read_table, stored

ERROR_RATE = 0.06
SHORT_CHARS = 40
BLOCK_CHARS = 4_000_000
# Two characters of one word. Thai, Lao, Burmese, Khmer, Chinese and Japanese have no spaces between words.
WITHIN_WORD = re.compile(
    r"[^\W\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{2}")


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(text: str, budget: int) -> list[tuple[int, str]]:
    """``text`` cut into ``budget`` + 1 pieces of about equal length, each with its position."""
    cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


def letter_masks(text: str) -> dict[str, int]:
    """For each character, an integer whose set bits are its positions in ``text``."""
    masks: dict[str, int] = {}
    for i, c in enumerate(text):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def least_distance(masks: dict[str, int], length: int, stretch: str) -> tuple[int, int]:
    """The least edit distance of a text (by its :func:`letter_masks`) to any part of ``stretch``, and where it ends."""
    full, high = (1 << length) - 1, 1 << (length - 1)
    plus, minus, distance, best = full, 0, length, (length, 0)
    for i, c in enumerate(stretch, 1):
        equal = masks.get(c, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | ~(horizontal | plus) & full
        down = plus & horizontal
        if up & high:
            distance += 1
        elif down & high:
            distance -= 1
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(vertical | up) & full, up & vertical
        if distance < best[0]:
            best = (distance, i)
    return best


def is_whole_words(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` neither starts nor ends within a word."""
    return not any(at and WITHIN_WORD.match(text, at - 1, at + 1) for at in (start, end))


class Searcher:
    """Finds the texts of one benchmark block in documents."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        import ahocorasick
        self.texts, places = [], {}
        for item_id, text in items:
            budget = int(len(text) * error_rate) if len(text) >= SHORT_CHARS else 0
            self.texts.append((item_id, len(text), budget, letter_masks(text)))
            for at, piece in pieces(text, budget):
                places.setdefault(piece, []).append((len(self.texts) - 1, at + len(piece)))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, found)
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """(item_id, distance, end in the plain text) of the first good occurrence of each benchmark text."""
        found, tried = {}, set()
        for end, places in self.pieces.iter(text):
            for k, piece_end in places:
                if k in found:
                    continue
                item_id, length, budget, masks = self.texts[k]
                if length < SHORT_CHARS:
                    if is_whole_words(text, end + 1 - length, end + 1):
                        found[k] = (item_id, 0, end + 1)
                    continue
                # An occurrence starts within the budget of where the piece puts it; nearby hits share one comparison.
                span = 2 * budget + 1
                near = (end + 1 - piece_end) // span
                if (k, near) in tried:
                    continue
                tried.add((k, near))
                start = max(0, near * span - budget)
                distance, at = least_distance(masks, length, text[start:(near + 1) * span + length + 2 * budget])
                if distance <= budget:
                    found[k] = (item_id, distance, start + at)
        return list(found.values())


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's plain texts in lists of ``block_chars`` characters at most, or of one longer text."""
    block, held = [], 0
    rows = benchmark.select("item_id", "text").where("text is not null").distinct()
    for item_id, text in rows.toLocalIterator():
        text = plain(text)
        if not text:
            continue
        if block and held + len(text) > block_chars:
            yield block
            block, held = [], 0
        block.append((item_id, text))
        held += len(text)
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """A row for each document and benchmark text in it: doc_id, item_id, edit distance and where it ends.

    ``ends_at`` counts characters of the document in lower case with single spaces. The search runs at once; its
    result is read from the shared checkpoint folder.
    """
    schema = "doc_id long, item_id long, distance int, ends_at long"
    spark, docs = docs.sparkSession, docs.select(F.col("doc_id").cast("long"), "text")

    def search(items: Broadcast[list[tuple[int, str]]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(items.value, error_rate)
            for batch in batches:
                rows = [(doc_id.as_py(), *hit) for doc_id, text in zip(batch.column(0), batch.column(1))
                        for hit in searcher.find(plain(text.as_py()))]
                columns = list(zip(*rows)) or [()] * 4
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["doc_id", "item_id", "distance", "ends_at"])
        return docs.mapInArrow(run, schema)

    path = None
    for block in _blocks(benchmark, block_chars):
        path = path or job_dir(spark, "benchmark_passages")
        items = spark.sparkContext.broadcast(block)
        search(items).write.mode("append").parquet(path)
        items.destroy()
    if not path:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).distinct()


def without_passages(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The documents that hold no benchmark text, with all their columns."""
    leaking = find_passages(docs, benchmark, error_rate).select("doc_id").distinct()
    return docs.join(stored(docs.sparkSession, leaking, "benchmark_leaks"), "doc_id", "left_anti")


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """All occurrences of a tables folder's benchmark in its documents."""
    return find_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
