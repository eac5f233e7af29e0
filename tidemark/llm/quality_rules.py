"""Line-first cleaning: rules for single lines, then a verdict on what is left of the document.

Every line with a word is judged by three rules:

* punctuation: its last word ends a sentence with a single mark, if its script has any, and few of its words hold symbols or shout; in a long
  line, an unfinished sentence may follow if it is at most ``MOST_UNENDED`` (half) of the line's words
* navigation: it isn't a list of entries between bars or angle brackets
* boilerplate: it holds at most one of ``BOILERPLATE``'s phrases for every ``LONG_LINE`` words, so none if it is short

Lines of ``LONG_LINE`` words or more are paragraphs or whole documents: a lost full stop or one phrase says little
about the rest of their text. Lines that fail are removed. A document is rejected if less than ``LEAST_KEPT`` (half) of its words stay. Before
that, the base rules reject documents of under ``LEAST_WORDS`` words, and those in which over ``MOST_REPEATED``
percent of the words stand in 8-word windows that occur twice or more.

Words are runs of characters other than ASCII white space. Whole texts are read; the work of a document grows with
its length, and memory is bounded by the longest text of an Arrow batch.

Defined results: a null text counts as empty, has no words and is rejected. Repeated rows are judged alike. Other
columns stay as they are; an empty table gives an empty one.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED = 30
LEAST_KEPT = 0.5
# As many words as a document needs, so that none fails for a single word or phrase of its only line.
LONG_LINE = LEAST_WORDS
MOST_UNENDED = 0.5
# Share of a line's words that may hold a symbol, a repeated mark or only capitals.
MOST_NOISY = 0.3
SYMBOLS = b"#*$%&|<>"
# Sentence marks and closing quotes of the Latin, Greek and Cyrillic scripts, then those of Chinese and Japanese, Indic
# scripts, Arabic and Urdu, Armenian, Ethiopic, Burmese, Khmer and Tibetan.
ENDINGS = tuple(mark.encode() for mark in (
    ".", "!", "?", ":", ";", '"', "'", ")", "…", "”", "“", "’", "»", "«", "。", "！", "？", "」", "』", "）", "।", "॥", "۔", "؟", "։", "።",
    "፧", "။", "។", "៕", "།"))
# First two bytes of Thai and Lao letters: these scripts have no mark for the end of a sentence.
UNMARKED = (b"\xe0\xb8", b"\xe0\xb9", b"\xe0\xba", b"\xe0\xbb")
SEPARATORS = (b"|", b">", b"<", "»".encode(), "·".encode(), "•".encode())
# Phrases of page furniture, in lower case. They count as whole words only: "sign in" isn't in "design in oak".
BOILERPLATE = (
    b"all rights reserved", b"accept cookies", b"click here", b"cookie policy", b"enable javascript", b"log in",
    b"log into", b"lorem ipsum", b"privacy policy", b"share this", b"sign in", b"sign into", b"sign up",
    b"skip to content", b"subscribe to", b"subscribe today", b"terms of service", b"terms of use", b"use cookies")
PHRASE = re.compile(rf"\b(?:{b'|'.join(BOILERPLATE).decode()})\b")
NOISY_WORD = re.compile(rb"[#*$%&|<>]|[!?]{2}")
FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, words_left long, "
          "base_failed boolean, kept boolean")


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words in windows that occur twice or more. Windows are compared by 64-bit hashes."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    if not same.any():
        return 0
    step = np.zeros(len(words) + 1, np.int64)
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    step[:n] += repeated
    step[window:window + n] -= repeated
    return int((np.cumsum(step[:-1]) > 0).sum())


def count_phrases(line: bytes) -> int:
    """How many of ``BOILERPLATE``'s phrases a line holds as whole words, repeated ones included."""
    low = line.lower()
    if not any(phrase in low for phrase in BOILERPLATE):
        return 0
    # As text, since word boundaries in bytes know no letters but ASCII's.
    return len(PHRASE.findall(low.decode("utf-8", "surrogatepass")))


def ends_sentence(word: bytes) -> bool:
    return word.endswith(ENDINGS) or word[-3:-1] in UNMARKED


def line_passes(line: bytes, words: list[bytes]) -> bool:
    """Whether a line with these words passes the punctuation, navigation and boilerplate rules."""
    unended = next((i for i, word in enumerate(reversed(words)) if ends_sentence(word)), len(words))
    if unended > (MOST_UNENDED * len(words) if len(words) >= LONG_LINE else 0):
        return False
    if sum(line.count(s) for s in SEPARATORS) * 4 > len(words):
        return False
    if NOISY_WORD.search(line) and sum(map(bool, map(NOISY_WORD.search, words))) > MOST_NOISY * len(words):
        return False
    return count_phrases(line) * LONG_LINE <= len(words)


def judge(text: str | None) -> tuple:
    """The values of ``FIELDS`` for a text, and the text without the lines that fail."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    seen, kept, n_dup, left = set(), [], 0, 0
    for line in data.split(b"\n"):
        own = line.split()
        if own:
            n_dup += line in seen
            seen.add(line)
            if not line_passes(line, own):
                continue
            left += len(own)
        kept.append(line)
    joined = b"".join(words)
    repeats = repeated_words(words)
    failed = n < LEAST_WORDS or 100 * repeats > MOST_REPEATED * n
    return (n, len(joined.decode("utf-8", "surrogatepass")), len(joined) - len(joined.translate(None, SYMBOLS)), n_dup,
            repeats, left, failed, not failed and left >= LEAST_KEPT * n,
            b"\n".join(kept).decode("utf-8", "surrogatepass"))


def with_verdicts(docs: DataFrame, column: str = "verdict", with_text: bool = False) -> DataFrame:
    """The documents with a struct of ``FIELDS`` as a further column; ``with_text`` adds ``clean_text`` to it."""
    fields = FIELDS + ", clean_text string" * with_text
    names = [f.split()[0] for f in fields.split(", ")]

    @F.pandas_udf(fields)
    def verdicts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t)[:len(names)] for t in texts], columns=names)

    # Marked so that Spark doesn't evaluate it again for each field or filter that uses it.
    return docs.withColumn(column, verdicts.asNondeterministic()("text"))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns; ``text`` without the removed lines, ``n_chars`` to match."""
    found = with_verdicts(docs, "_quality_verdict", with_text=True).where("_quality_verdict.kept")
    new = {"text": F.col("_quality_verdict.clean_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("_quality_verdict.clean_text").cast(docs.schema["n_chars"].dataType)
    return found.withColumns(new).select(*docs.columns)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of every document of a tables folder."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return with_verdicts(docs).select("doc_id", "verdict.*")
