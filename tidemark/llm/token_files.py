"""Token ids of whole documents in patched frame-of-reference blocks.

A token file set is a Parquet folder with a row per document, in ascending ``doc_id`` order over its files. The ids
of a document are cut into blocks of ``BLOCK`` (128). Of each block the minimum is subtracted, and the differences
are packed at the width in bits that holds the ``PERCENTILE`` (90th percentile) difference. Ids that need more bits
are outliers: the document's exception list holds their positions and ids. Columns:

* ``doc_id``, ``n_tokens``; ``segment`` (the file's place in the order) and ``before`` (ids before it in the segment)
* ``bases``: the minimum of each block, 32-bit integers; ``widths``: the width of each block, bytes
* ``starts``: where each block starts in ``packed``, 64-bit integers, so a reader can go straight to a block
* ``packed``: per block four words of 32 bits for each bit of width; value i takes the bits from i * width on
* ``exception_at``, ``exception_ids``: 32-bit integers

All numbers are little-endian. Several documents are encoded and packed at once, about ``CHUNK_CHARS``
characters at a time, and unpacked about ``CHUNK_IDS`` ids at a time.

Defined results: a null or empty text has only the end id. Rows that repeat a ``doc_id`` are each written, side by
side. Other columns are ignored. An empty table gives an empty file set.
"""

from __future__ import annotations

import codecs
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import job_dir
from tidemark.llm.tables import read_table, stored

BLOCK = 128
PERCENTILE = 90
CHUNK_IDS = 1 << 20
CHUNK_CHARS = 1 << 21
# Words whose ids a worker process keeps; beyond it the process starts anew.
KNOWN_WORDS = 600_000
LEARNT_AT_ONCE = 10_000
# ASCII characters that are neither letters, digits nor white space.
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Latin and Cyrillic letters that are composed and whose lower case is one letter too, unlike that of U+0130.
PLAIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f\u0400-\u0481\u048a-\u052f]+")
# The characters by which the tokenizer names bytes: printable ones stand for themselves, the others count up from 256.
# Spaces are left as they are here, to part words.
UNNAMED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
BYTE_NAMES = "".join(chr(256 + UNNAMED.index(b)) if b in UNNAMED and b != 32 else chr(b) for b in range(256))
VOCABULARY = "word_bpe_49k.json"
END_ID = 1

SCHEMA = ("doc_id long, segment int, before long, n_tokens long, bases binary, widths binary, starts binary, "
          "packed binary, exception_at binary, exception_ids binary")


def _lowered(text: bytes) -> bytes:
    """``text`` with A-Z in lower case, or unchanged if that could alter its ids.

    The tokenizer composes letters before it lower-cases them, and looks for special tokens such as ``<|endoftext|>``
    before both. The lead bytes CC and CD are those of the combining marks that compose with A-Z.
    """
    return text if b"\xcc" in text or b"\xcd" in text or b"<|" in text else text.lower()


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, so that a word's ids don't depend on its neighbours.

    Each distinct word then passes through the tokenizer once; the ids of a text are those of its words in order. The
    tokenizer splits a word into runs of letters and of other characters, and works on a lower-case text with a character
    for each byte. Words of ``PLAIN`` letters are one run each, so thousands of them are brought into that form at once
    and pass without its slow preparation. ASCII marks after them are a run of their own.
    """

    def __init__(self, path: str, known_words: int = KNOWN_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        self.of_plain = Tokenizer.from_file(path)
        self.of_plain.normalizer = normalizers.Sequence([])
        self.of_plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.known_words = known_words
        self.known: dict[bytes, bytes] = {}
        names = self.tokenizer.get_vocab()
        self.is_end = np.zeros(max(names.values()) + 1, bool)
        self.is_end[[i for name, i in names.items() if name.endswith("</w>")]] = True

    def _keep(self, words: list[bytes], ids: list[int], ends: np.ndarray) -> None:
        data, cuts = np.array(ids, "<u4").tobytes(), (4 * ends).tolist()
        self.known.update(zip(words, [data[a:b] for a, b in zip([0, *cuts], cuts)]))

    def _learn(self, words: set[bytes]) -> None:
        # Of bytes, only ASCII letters count as alphabetic, which spares most words the pattern.
        plain, marked, bodies, other = {w for w in words if w.isalpha()}, [], [], []
        for word in words.difference(plain):
            body = word.rstrip(MARKS)
            if not body.isalpha() and (body.isascii() or not PLAIN.fullmatch(body.decode("utf-8"))):
                other.append(word)
            elif body == word:
                plain.add(word)
            else:
                marked.append(word)
                bodies.append(body)
        # Letters and the marks after them are two runs, so such words are put together from these.
        marks = [word[len(body):] for word, body in zip(marked, bodies)]
        plain.update(set(bodies).difference(self.known))
        plain = list(plain)
        other += set(marks).difference(self.known, other)
        for i in range(0, len(plain), LEARNT_AT_ONCE):
            part = plain[i:i + LEARNT_AT_ONCE]
            # Each run ends in an id that is marked as a word's end.
            text, _ = codecs.charmap_decode(b" ".join(part).decode().lower().encode(), "strict", BYTE_NAMES)
            ids = self.of_plain.encode_batch_fast([text], add_special_tokens=False)[0].ids
            self._keep(part, ids, np.flatnonzero(self.is_end[ids]) + 1)
        for i in range(0, len(other), LEARNT_AT_ONCE):
            part = other[i:i + LEARNT_AT_ONCE]
            found = self.tokenizer.encode([w.decode() for w in part], is_pretokenized=True, add_special_tokens=False)
            self._keep(part, found.ids, np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(part)), "right"))
        for word, body, mark in zip(marked, bodies, marks):
            self.known[word] = self.known[body] + self.known[mark]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        texts = [_lowered((t or "").encode("utf-8", "replace")).split() for t in texts]
        words = set().union(*texts)
        if len(self.known) + len(words) > self.known_words:
            self.known.clear()
        self._learn(words.difference(self.known))
        return [b"".join(map(self.known.__getitem__, t)) for t in texts]


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def _layout(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of documents with these lengths: blocks of each, the first block of each, and each id's place in the blocks."""
    blocks = -(-lengths // BLOCK)
    first = np.cumsum(blocks) - blocks
    before = np.cumsum(lengths) - lengths
    return blocks, first, np.repeat(first * BLOCK - before, lengths) + np.arange(lengths.sum())


def pack(ids: np.ndarray, lengths: np.ndarray) -> list[dict]:
    """The block columns of documents whose ids stand one after another in ``ids``."""
    blocks, first, place = _layout(lengths)
    total = int(blocks.sum())
    grid = np.full(total * BLOCK, np.iinfo(np.uint32).max, np.uint32)
    grid[place] = ids
    grid = grid.reshape(total, BLOCK)
    bases = grid.min(axis=1, initial=np.iinfo(np.uint32).max)
    filled = np.zeros(total * BLOCK, bool)
    filled[place] = True
    over = np.where(filled.reshape(total, BLOCK), grid - bases[:, None], 0)
    kept = BLOCK * PERCENTILE // 100
    widths = np.ceil(np.log2(np.partition(over, kept, axis=1)[:, kept] + 1.0)).astype(np.uint8)
    pieces = [b""] * total
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        values = np.ascontiguousarray(over[rows].T) & np.uint32((1 << width) - 1)
        words = np.zeros((4 * width, len(rows)), np.uint32)
        for i in range(BLOCK):
            word, shift = divmod(i * width, 32)
            words[word] |= values[i] << np.uint32(shift)
            if shift + width > 32:
                words[word + 1] |= values[i] >> np.uint32(32 - shift)
        data, size = np.ascontiguousarray(words.T).astype("<u4").tobytes(), 16 * width
        for k, row in enumerate(rows.tolist()):
            pieces[row] = data[k * size:(k + 1) * size]
    outlier_row, outlier_at = np.nonzero(over >> widths[:, None].astype(np.uint32))
    outliers = grid[outlier_row, outlier_at].astype("<u4")
    bounds = np.searchsorted(outlier_row, np.append(first, total))
    out = []
    for d, (a, n) in enumerate(zip(first.tolist(), blocks.tolist())):
        b, (x, y) = a + n, bounds[d:d + 2]
        sizes = 16 * widths[a:b].astype("<i8")
        out.append({
            "bases": bases[a:b].astype("<u4").tobytes(), "widths": widths[a:b].tobytes(),
            "starts": (np.cumsum(sizes) - sizes).astype("<i8").tobytes(), "packed": b"".join(pieces[a:b]),
            "exception_at": ((outlier_row[x:y] - a) * BLOCK + outlier_at[x:y]).astype("<u4").tobytes(),
            "exception_ids": outliers[x:y].tobytes()})
    return out


def unpack(rows: list[dict]) -> np.ndarray:
    """The ids of the documents of some rows, one after another."""
    lengths = np.array([r["n_tokens"] for r in rows], np.int64)
    blocks, first, place = _layout(lengths)
    total = int(blocks.sum())
    bases = np.frombuffer(b"".join(r["bases"] for r in rows), "<u4")
    widths = np.frombuffer(b"".join(r["widths"] for r in rows), np.uint8)
    packed = b"".join(r["packed"] for r in rows)
    sizes = 16 * widths.astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    grid = np.repeat(bases, BLOCK).reshape(total, BLOCK)
    for width in np.unique(widths[widths > 0]).tolist():
        at = np.flatnonzero(widths == width)
        size = 16 * width
        data = b"".join([packed[s:s + size] for s in starts[at].tolist()])
        words = np.ascontiguousarray(np.frombuffer(data, "<u4").reshape(len(at), 4 * width).T)
        values = np.empty((BLOCK, len(at)), np.uint32)
        for i in range(BLOCK):
            word, shift = divmod(i * width, 32)
            values[i] = words[word] >> np.uint32(shift)
            if shift + width > 32:
                values[i] |= words[word + 1] << np.uint32(32 - shift)
        grid[at] += (values & np.uint32((1 << width) - 1)).T
    grid = grid.reshape(-1)
    exceptions = [np.frombuffer(r["exception_at"], "<u4") for r in rows]
    where = np.repeat(first * BLOCK, [len(e) for e in exceptions]) + np.concatenate(exceptions, dtype=np.int64)
    grid[where] = np.frombuffer(b"".join(r["exception_ids"] for r in rows), "<u4")
    return grid[place]


def ids_between(row, start: int, stop: int) -> np.ndarray:
    """The ids at positions from ``start`` to before ``stop`` of a document's row, reading only their blocks."""
    stop = min(stop, row["n_tokens"])
    a, b = start // BLOCK, -(-stop // BLOCK)
    if start >= stop:
        return np.empty(0, np.uint32)
    starts = np.append(np.frombuffer(row["starts"], "<i8"), len(row["packed"]))
    at = np.frombuffer(row["exception_at"], "<u4")
    x, y = np.searchsorted(at, [a * BLOCK, b * BLOCK]).tolist()
    part = {"n_tokens": min(b * BLOCK, row["n_tokens"]) - a * BLOCK, "bases": row["bases"][4 * a:4 * b],
            "widths": row["widths"][a:b], "packed": row["packed"][starts[a]:starts[b]],
            "exception_at": (at[x:y] - np.uint32(a * BLOCK)).astype("<u4").tobytes(),
            "exception_ids": row["exception_ids"][4 * x:4 * y]}
    return unpack([part])[start - a * BLOCK:stop - a * BLOCK]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode every whole text with the tokenizer file ``vocabulary`` and write the token files to ``path``.

    The tokenizer must drop white space (see :class:`WordEncoder`). Each document ends with ``end_id``.
    """
    end = np.array([end_id], "<u4").tobytes()
    columns = [c.split()[0] for c in SCHEMA.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, segment = _encoder(vocabulary), 0, TaskContext.get().partitionId()

        def rows(doc_ids, texts):
            nonlocal before
            texts = [ids + end for ids in encoder.encode(texts)]
            lengths = np.array([len(t) // 4 for t in texts], np.int64)
            packed = pack(np.frombuffer(b"".join(texts), "<u4"), lengths)
            befores = (before + np.cumsum(lengths) - lengths).tolist()
            before += int(lengths.sum())
            data = {"doc_id": doc_ids, "segment": [segment] * len(doc_ids), "before": befores,
                    "n_tokens": lengths.tolist()} | {c: [p[c] for p in packed] for c in columns[4:]}
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()] + [pa.binary()] * 6
            return pa.RecordBatch.from_arrays([pa.array(data[c], t) for c, t in zip(columns, types)], columns)

        for batch in batches:
            doc_ids, texts, held = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(text.as_py())
                held += len(texts[-1] or "")
                if held >= CHUNK_CHARS:
                    yield rows(doc_ids, texts)
                    doc_ids, texts, held = [], [], 0
            if doc_ids:
                yield rows(doc_ids, texts)

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SCHEMA).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a token file set, with ``start``: how many ids stand before the document in the whole set."""
    files = spark.read.schema(SCHEMA).parquet(path)
    totals = files.groupBy("segment").agg(F.sum("n_tokens").alias("held"))
    earlier = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    totals = stored(spark, totals.select("segment", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("_segment_start")),
                    "token_segments")
    return files.join(totals, "segment").withColumn("start", F.col("_segment_start") + F.col("before")) \
        .drop("_segment_start")


def digests(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids (as little-endian 32-bit integers), from token files."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows):
            ids = unpack(rows).astype("<u4", copy=False)
            ends = np.cumsum([r["n_tokens"] for r in rows]).tolist()
            crcs = [zlib.crc32(ids[end - r["n_tokens"]:end]) for r, end in zip(rows, ends)]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[c] for r in rows], pa.int64()) for c in ("doc_id", "start", "n_tokens")]
                + [pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

        for batch in batches:
            rows, held = [], 0
            for i in range(batch.num_rows):
                rows.append({c: batch.column(k)[i].as_py() for k, c in enumerate(batch.schema.names)})
                held += rows[-1]["n_tokens"]
                if held >= CHUNK_IDS:
                    yield result(rows)
                    rows, held = [], 0
            if rows:
                yield result(rows)

    return files.select("doc_id", "start", "n_tokens", "bases", "widths", "packed", "exception_at", "exception_ids") \
        .mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write the token files of some documents to a fresh shared folder, and give the digests of what they hold.

    ``vocabulary`` defaults to the word tokenizer in the folder that the variable ``TOKENIZER_DIR`` names.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "token_files")
    write_token_files(docs, path, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return digests(read_token_files(spark, path))


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Token files of all documents of a tables folder: where each document starts, its length and checksum."""
    return encode_documents(read_table(spark, tables, "documents"))
