"""Declared schemas of the log envelope, messages, reports and side tables.

Every source reads with these schemas instead of inferring one, so a streaming
read and a batch read of the same folder agree, and a malformed file fails
loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# One record of a topic log, in the column order of Spark's Kafka source.
ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
# Identity of a record: a redelivered copy repeats all three.
RECORD_KEY = ["topic", "partition", "offset"]

# A parsed payload.
MESSAGE = StructType([
    StructField("message", LongType()),
    StructField("uid", StringType()),
])

CONSUMER_SESSIONS = StructType([
    StructField("session_id", LongType()),
    StructField("group_id", StringType()),
    StructField("client", StringType()),
    StructField("topics", StringType()),
    StructField("offset_reset", StringType()),
    StructField("started_at", TimestampType()),
    StructField("stopped_at", TimestampType()),
    StructField("window_ms", LongType()),
    StructField("batch_ms", LongType()),
    StructField("score_factor", IntegerType()),
    StructField("host", StringType()),
    StructField("conf", StringType()),
])

OFFSET_COMMITS = StructType([
    StructField("group_id", StringType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("committed_offset", LongType()),
    StructField("committed_at", TimestampType()),
    StructField("session_id", LongType()),
    StructField("metadata", StringType()),
])

WINDOW_REPORTS = StructType([
    StructField("session_id", LongType()),
    StructField("host", StringType()),
    StructField("printed_at", TimestampType()),
    StructField("text", StringType()),
])

# Columns of a window report, after any grouping keys.
REPORT_COLUMNS = ["window_start_ms", "expected_ms", "message_count", "first_raw",
                  "first_json", "first_score", "first_age_ms"]

TABLE_SCHEMAS = {
    "log_records": ENVELOPE,
    "consumer_sessions": CONSUMER_SESSIONS,
    "offset_commits": OFFSET_COMMITS,
    "window_reports": WINDOW_REPORTS,
}

__all__ = ["ENVELOPE", "ENVELOPE_COLUMNS", "RECORD_KEY", "MESSAGE", "CONSUMER_SESSIONS",
           "OFFSET_COMMITS", "WINDOW_REPORTS", "REPORT_COLUMNS", "TABLE_SCHEMAS"]
