"""Tables of distinct-message counts and first messages, merged run by run.

A run stores which offsets it saw as bits: for each window (and keys), partition and 64 neighbouring offsets one long
integer, and the first record among them. Merging takes the union of the bits and the least record. So a copy of a record
never counts again, however late it comes and whichever run brings it, and no stream has to remember what it has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import SCORE_FACTOR, WINDOW_MS
from tidemark.functions.timebuckets import bucket_start_ms
from tidemark.operators.windows import merge_words, report_columns, seen_words, word_summary
from tidemark.sinks.span_table import SpanTable

KEY_TYPES = {"window_start_ms": "bigint", "uid": "string"}
FIRST = ("struct<timestamp: timestamp, topic: string, partition: int, offset: bigint, raw: string, message: bigint, "
         "uid: string, ms: bigint>")


class CountTable:
    """Distinct records per ``keys`` (of ``KEY_TYPES``), and with ``first`` also the first record."""

    def __init__(self, path: str, keys: list[str], first: bool = False):
        self.keys = keys
        self.first = first
        schema = ", ".join([*[f"{k} {KEY_TYPES[k]}" for k in keys], "_topic string", "_partition int", "_word bigint",
                            "seen bigint", *[f"first {FIRST}"] * first])
        self.runs = SpanTable(path, schema, lambda words: merge_words(words, keys))

    def merge_run(self, records: DataFrame, run: int) -> None:
        """Merge records into the table as run ``run``; a repeated run changes nothing."""
        self.runs.store(seen_words(records, self.keys, self.first), run)

    def run(self, spark: SparkSession, run: int) -> DataFrame:
        """What run ``run`` alone stored."""
        return self.runs.read(spark, run, run, widest=1)

    def totals(self, spark: SparkSession, only: DataFrame | None = None) -> DataFrame:
        """``keys``, ``message_count`` and ``first``, for all keys or those in the table ``only``."""
        rows = self.runs.read(spark)
        if only is not None:
            rows = rows.join(only.select(*self.keys).distinct(), self.keys, "left_semi")
        return word_summary(rows, self.keys)


class ReportTable:
    """The window report of all records merged so far, per window of ``window_ms`` and ``keys``."""

    def __init__(self, path: str, window_ms: int = WINDOW_MS, keys: list[str] | None = None):
        self.window_ms = window_ms
        self.keys = keys or []
        self.counts = CountTable(path, ["window_start_ms", *self.keys], first=True)

    def merge_run(self, records: DataFrame, run: int) -> None:
        """Merge valid ``records``, which may hold copies, as run ``run``; runs are numbered from 0 on."""
        window = bucket_start_ms(F.col("timestamp"), self.window_ms)
        self.counts.merge_run(records.withColumn("window_start_ms", window), run)

    def read(self, spark: SparkSession, factor: int = SCORE_FACTOR) -> DataFrame:
        """The report rows of the merged table; none if no valid record was merged."""
        return report_columns(self.counts.totals(spark), self.window_ms, self.keys, factor)
