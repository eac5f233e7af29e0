"""Window reports: message count and first message per time window.

A report row describes one window (and optional grouping keys) with at least
one valid record: how many valid records it holds, and the first of them by
(timestamp, topic, partition, offset) - its raw text, canonical JSON, lead-byte
score and age (window end minus its timestamp). Windows without valid records
produce no row.

The aggregate takes count and first-record in one pass, planned as a partial
aggregate before the shuffle and a final one after it, so each task sends one
row per window and key, however skewed the windows are.

:func:`log_summary` takes a log that still holds redelivered copies: it counts
offsets in bitmaps, so no record has to be shuffled only to drop its copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.config import SCORE_FACTOR, WINDOW_MS
from tidemark.functions.payload import canonical_json, lead_byte_score
from tidemark.functions.timebuckets import bucket_start_ms, epoch_ms

FIRST_ORDER = ["timestamp", "topic", "partition", "offset"]


def first_of(value: Column, order: list[str], when: Column | None = None) -> Column:
    """``value`` of the row with the least ``order``; rows failing ``when`` are skipped."""
    key = F.struct(*[F.col(c) for c in order])
    if when is not None:
        key = F.when(when, key)
    return F.min_by(value, key)


def window_summary(records: DataFrame, window_ms: int = WINDOW_MS, keys: list[str] | None = None,
                   order: list[str] | None = None, valid: Column | None = None) -> DataFrame:
    """Per window (and ``keys``): ``message_count`` and the ``first`` valid record.

    ``records`` are distinct records with timestamp, topic, partition, offset,
    raw, message and uid; ``valid`` says which count (all when None).
    """
    keys = keys or []
    order = order or FIRST_ORDER
    first = F.struct(F.col("raw"), F.col("message"), F.col("uid"), epoch_ms(F.col("timestamp")).alias("ms"))
    count = F.count_if(valid) if valid is not None else F.count(F.lit(1))
    return (records
            .withColumn("window_start_ms", bucket_start_ms(F.col("timestamp"), window_ms))
            .groupBy("window_start_ms", *keys)
            .agg(count.alias("message_count"), first_of(first, order, valid).alias("first"))
            .where(F.col("message_count") > 0))


def seen_offsets(when: Column | None = None) -> Column:
    """A bitmap of the offsets of one :func:`offset_group`, or of its rows that meet ``when``."""
    bit = F.bitmap_bit_position(F.col("offset"))
    return F.bitmap_construct_agg(bit if when is None else F.when(when, bit))


def offset_group() -> list[Column]:
    """Grouping columns under which an offset has a bit of its own."""
    return [F.col("topic"), F.col("partition"), F.bitmap_bucket_number(F.col("offset")).alias("_block")]


def log_summary(rows: DataFrame, window_ms: int = WINDOW_MS, keys: list[str] | None = None) -> DataFrame:
    """As :func:`window_summary`, over log rows with their verdict that may hold copies.

    ``keys`` are the topic, the partition, or columns of few values that follow from a record's time.
    """
    keys = keys or []
    of_time = [k for k in keys if k not in ("topic", "partition")]
    valid = F.col("reason").isNull()
    first = F.struct(*[F.col(c) for c in FIRST_ORDER], F.col("raw"), F.col("message"), F.col("uid"),
                     epoch_ms(F.col("timestamp")).alias("ms"))
    return (rows.groupBy(bucket_start_ms(F.col("timestamp"), window_ms).alias("window_start_ms"), *offset_group(), *of_time)
            .agg(seen_offsets(valid).alias("_seen"), F.min(F.when(valid, first)).alias("first"))
            .groupBy("window_start_ms", *keys)
            .agg(F.sum(F.bitmap_count("_seen")).alias("message_count"), F.min("first").alias("first"))
            .where(F.col("message_count") > 0))


def seen_words(records: DataFrame, keys: list[str], first: bool = True) -> DataFrame:
    """Which offsets of some valid records, copies included, were seen per ``keys``; with ``first`` also the first record.

    A row stands for 64 neighbouring offsets of a partition, the bits of ``seen``. That is far less than a bitmap where
    keys share a partition's records between them, as uids do.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("offset").bitwiseAND(F.lit(63)).cast("int"))
    record = F.struct(*FIRST_ORDER, "raw", "message", "uid", epoch_ms(F.col("timestamp")).alias("ms")).alias("first")
    return merge_words(records.select(
        *keys, F.col("topic").alias("_topic"), F.col("partition").alias("_partition"),
        F.shiftright("offset", 6).alias("_word"), bit.alias("seen"), *[record] * first), keys)


def merge_words(words: DataFrame, keys: list[str]) -> DataFrame:
    """The union of :func:`seen_words` of several sets of records, which may overlap."""
    first = [F.min("first").alias("first")] * ("first" in words.columns)
    return words.groupBy(*keys, "_topic", "_partition", "_word").agg(F.bit_or("seen").alias("seen"), *first)


def word_summary(words: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``message_count`` and ``first``, if there is one, from merged :func:`seen_words`."""
    first = [F.min("first").alias("first")] * ("first" in words.columns)
    return words.groupBy(*keys).agg(F.sum(F.bit_count("seen")).cast("bigint").alias("message_count"), *first)


def report_columns(summary: DataFrame, window_ms: int | Column = WINDOW_MS, keys: list[str] | None = None,
                   factor: int | Column = SCORE_FACTOR) -> DataFrame:
    """Turn a :func:`window_summary` into report rows."""
    keys = keys or []
    return summary.select(
        "window_start_ms",
        F.lit(window_ms).cast("bigint").alias("expected_ms"),
        F.col("message_count").cast("bigint").alias("message_count"),
        F.col("first.raw").alias("first_raw"),
        canonical_json(F.col("first.message"), F.col("first.uid")).alias("first_json"),
        lead_byte_score(F.col("first.uid"), factor).alias("first_score"),
        (F.col("window_start_ms") + window_ms - F.col("first.ms")).alias("first_age_ms"),
        *keys)


def window_report(records: DataFrame, window_ms: int = WINDOW_MS, keys: list[str] | None = None,
                  order: list[str] | None = None, valid: Column | None = None,
                  factor: int = SCORE_FACTOR) -> DataFrame:
    """Report rows per window and ``keys`` over distinct records."""
    return report_columns(window_summary(records, window_ms, keys, order, valid), window_ms, keys, factor)
