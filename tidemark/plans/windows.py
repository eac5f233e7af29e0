"""Window jobs over the topic log: reports, counts, first records, latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import WINDOW_MS
from tidemark.functions.payload import is_valid
from tidemark.functions.report_text import render_report
from tidemark.functions.timebuckets import HOUR_MS, bucket_start_ms, epoch_ms
from tidemark.operators.records import read_rows, valid_rows
from tidemark.operators.windows import (
    FIRST_ORDER, first_of, log_summary, offset_group, report_columns, seen_offsets, seen_words, word_summary)
from tidemark.plans.verdict_sql import bucket_sql, ms_sql, report_sql, with_verdicts
from tidemark.sources.tables import read_log


def window_report(spark: SparkSession, tables: str, window_ms: int = WINDOW_MS) -> DataFrame:
    """Per window with a valid record: count, and the first message's text, JSON, score and age."""
    return report_columns(log_summary(read_rows(read_log(spark, tables)), window_ms), window_ms)


def window_count(spark: SparkSession, tables: str, window_ms: int = WINDOW_MS) -> DataFrame:
    """Per window with a record: distinct records and valid messages."""
    rows = read_rows(read_log(spark, tables), ["topic", "partition", "offset", "timestamp", "reason"])
    return (rows.groupBy(bucket_start_ms(F.col("timestamp"), window_ms).alias("window_start_ms"), *offset_group())
            .agg(seen_offsets().alias("_all"), seen_offsets(is_valid()).alias("_valid"))
            .groupBy("window_start_ms")
            .agg(F.sum(F.bitmap_count("_all")).alias("record_count"),
                 F.sum(F.bitmap_count("_valid")).alias("message_count")))


def window_first(spark: SparkSession, tables: str, window_ms: int = WINDOW_MS) -> DataFrame:
    """The first valid record of each window: its identity, timestamp and text."""
    records = valid_rows(read_log(spark, tables), ["topic", "partition", "offset", "timestamp", "raw"])
    first = F.struct(*[F.col(c) for c in FIRST_ORDER], F.col("raw"))
    return (records.groupBy(bucket_start_ms(F.col("timestamp"), window_ms).alias("window_start_ms"))
            .agg(first_of(first, FIRST_ORDER).alias("f"))
            .select("window_start_ms", "f.topic", "f.partition", "f.offset", "f.timestamp",
                    F.col("f.raw").alias("first_raw")))


def window_sliding(spark: SparkSession, tables: str, length_ms: int = HOUR_MS,
                   slide_ms: int = HOUR_MS // 2) -> DataFrame:
    """Valid-message count and first text in windows of ``length_ms`` starting every ``slide_ms``.

    Records are first summarised per slide-sized pane; each window then merges
    its ``length_ms / slide_ms`` panes. Only the pane summaries are repeated,
    never the records.
    """
    if length_ms % slide_ms:
        raise ValueError("window length must be a multiple of the slide")
    panes_per_window = length_ms // slide_ms
    panes = log_summary(read_rows(read_log(spark, tables)), slide_ms).select(
        F.col("window_start_ms").alias("pane"), F.col("message_count").alias("n"), "first")
    shifts = F.array(*[F.lit(i * slide_ms).cast("bigint") for i in range(panes_per_window)])
    return (panes.select(F.explode(shifts).alias("shift"), "pane", "n", "first")
            .groupBy((F.col("pane") - F.col("shift")).alias("window_start_ms"))
            .agg(F.sum("n").alias("message_count"), F.min("first").alias("first"))
            .select("window_start_ms", (F.col("window_start_ms") + length_ms).alias("window_end_ms"),
                    F.col("message_count").cast("bigint").alias("message_count"),
                    F.col("first.raw").alias("first_raw")))


def window_latency(spark: SparkSession, tables: str, window_ms: int = WINDOW_MS) -> DataFrame:
    """Per window: expected length, and how long before its end the first and last valid messages came."""
    records = valid_rows(read_log(spark, tables), ["topic", "partition", "offset", "timestamp"])
    first = F.struct(*[F.col(c) for c in FIRST_ORDER])
    end = F.col("window_start_ms") + window_ms
    return (records.groupBy(bucket_start_ms(F.col("timestamp"), window_ms).alias("window_start_ms"))
            .agg(F.min(first).alias("first"), F.max(epoch_ms(F.col("timestamp"))).alias("last_ms"))
            .select("window_start_ms", F.lit(window_ms).cast("bigint").alias("expected_ms"),
                    (end - epoch_ms(F.col("first.timestamp"))).alias("first_age_ms"),
                    (end - F.col("last_ms")).alias("last_age_ms")))


def report_text(spark: SparkSession, tables: str, window_ms: int = WINDOW_MS) -> DataFrame:
    """Each window report rendered as its printed text block."""
    return window_report(spark, tables, window_ms).select("window_start_ms", render_report().alias("text"))


def window_report_by_uid(spark: SparkSession, tables: str, window_ms: int = WINDOW_MS) -> DataFrame:
    """Window reports per uid (compared exactly)."""
    columns = ["topic", "partition", "offset", "timestamp", "raw", "message", "uid"]
    records = valid_rows(read_log(spark, tables), columns) \
        .withColumn("window_start_ms", bucket_start_ms(F.col("timestamp"), window_ms))
    keys = ["window_start_ms", "uid"]
    return report_columns(word_summary(seen_words(records, keys), keys), window_ms, ["uid"])


def window_report_by_partition(spark: SparkSession, tables: str, window_ms: int = WINDOW_MS) -> DataFrame:
    """Window reports per topic partition; the first record is the least (timestamp, offset)."""
    keys = ["topic", "partition"]
    return report_columns(log_summary(read_rows(read_log(spark, tables)), window_ms, keys), window_ms, keys)


def hourly_rollup(spark: SparkSession, tables: str, window_ms: int = WINDOW_MS) -> DataFrame:
    """Window reports rolled up to UTC hours: windows, messages, busiest window, the hour's first text."""
    reports = window_report(spark, tables, window_ms)
    hour = (F.col("window_start_ms") - F.pmod(F.col("window_start_ms"), F.lit(HOUR_MS))).alias("hour_start_ms")
    return (reports.groupBy(hour)
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.sum("message_count").cast("bigint").alias("message_count"),
                 F.max("message_count").alias("busiest_count"),
                 F.min_by("first_raw", "window_start_ms").alias("first_raw")))


# Reference statements in DuckDB SQL over the log table, for tests.
WINDOW_REPORT_SQL = with_verdicts(report_sql())
WINDOW_COUNT_SQL = with_verdicts(f"""
SELECT {bucket_sql(10_000)} AS window_start_ms, count(*) AS record_count,
       count(*) FILTER (WHERE reason IS NULL) AS message_count
FROM verdicts GROUP BY 1""")
WINDOW_FIRST_SQL = with_verdicts(f"""
, v AS (SELECT *, {bucket_sql(10_000)} AS window_start_ms FROM verdicts WHERE reason IS NULL)
SELECT window_start_ms, topic, "partition", "offset", "timestamp", raw AS first_raw FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY "timestamp", topic, "partition", "offset") AS rn
  FROM v) WHERE rn = 1""")
WINDOW_SLIDING_SQL = with_verdicts(f"""
, v AS (SELECT *, {bucket_sql(1_800_000)} AS pane FROM verdicts WHERE reason IS NULL)
, w AS (SELECT *, pane AS window_start_ms FROM v UNION ALL SELECT *, pane - 1800000 AS window_start_ms FROM v)
SELECT window_start_ms, window_start_ms + 3600000 AS window_end_ms, CAST(cnt AS BIGINT) AS message_count,
       raw AS first_raw FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY "timestamp", topic, "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY window_start_ms) AS cnt FROM w) WHERE rn = 1""")
WINDOW_LATENCY_SQL = with_verdicts(f"""
, v AS (SELECT *, {ms_sql()} AS ms, {bucket_sql(10_000)} AS window_start_ms FROM verdicts WHERE reason IS NULL)
SELECT window_start_ms, CAST(10000 AS BIGINT) AS expected_ms,
       window_start_ms + 10000 - min(ms) AS first_age_ms, window_start_ms + 10000 - max(ms) AS last_age_ms
FROM v GROUP BY window_start_ms""")
REPORT_TEXT_SQL = with_verdicts(report_sql().replace("SELECT window_start_ms, CAST", ", rep AS (SELECT window_start_ms, CAST", 1)
                                + """)
SELECT window_start_ms, '""" + "*" * 75 + """' || chr(10) || 'Processing time: ' || first_age_ms || chr(10)
       || 'Expected time: ' || expected_ms || chr(10) || 'Processed messages: ' || message_count || chr(10)
       || 'Message example: ' || first_raw || chr(10) || 'Recovered json: ' || first_json AS text
FROM rep""")
WINDOW_REPORT_BY_UID_SQL = with_verdicts(report_sql(keys=["uid"]))
WINDOW_REPORT_BY_PARTITION_SQL = with_verdicts(report_sql(keys=["topic", '"partition"'], order='"timestamp", "offset"'))
HOURLY_ROLLUP_SQL = with_verdicts(report_sql().replace("SELECT window_start_ms, CAST", ", rep AS (SELECT window_start_ms, CAST", 1)
                                  + """)
SELECT window_start_ms - ((window_start_ms % 3600000) + 3600000) % 3600000 AS hour_start_ms, count(*) AS windows,
       CAST(sum(message_count) AS BIGINT) AS message_count, max(message_count) AS busiest_count,
       arg_min(first_raw, window_start_ms) AS first_raw
FROM rep GROUP BY 1""")
