"""Rerun consumer sessions over the log: the window reports that each would print.

Sessions differ in topics, start, stop, window length and score factor, but they read the same log. So it is summarised
once, in panes that fit into the windows of all sessions: as long as the greatest common divisor of their lengths, and cut
where a session starts or stops. Each session's windows are then merged from its panes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timebuckets import bucket_start_ms
from tidemark.operators.records import read_rows
from tidemark.operators.windows import log_summary, report_columns
from tidemark.plans.consumers import reset_policy, topic_names
from tidemark.plans.verdict_sql import canonical_sql, score_sql, with_verdicts
from tidemark.schemas import REPORT_COLUMNS
from tidemark.sources.tables import read_log, read_sessions


def cut_panes(rows: DataFrame, sessions: DataFrame, pane_ms: int) -> DataFrame:
    """Valid-message count and first record of every pane of each topic, for log rows with their verdict.

    No session starts or stops within a pane's records: ``cut`` counts the starts and stops before them in their time bucket.
    """
    times = sessions.select(F.explode(F.array("begins_at", "stopped_at")).alias("at")).where(F.col("at").isNotNull())
    cuts = times.groupBy(bucket_start_ms(F.col("at"), pane_ms).alias("_bucket")).agg(F.collect_set("at").alias("_cuts"))
    passed = F.size(F.filter("_cuts", lambda at: at <= F.col("timestamp")))
    rows = rows.withColumn("_bucket", bucket_start_ms(F.col("timestamp"), pane_ms)).join(cuts, "_bucket", "left") \
        .withColumn("cut", F.when(F.col("_cuts").isNotNull(), passed).otherwise(0)).drop("_bucket", "_cuts")
    return log_summary(rows, pane_ms, ["topic", "cut"])


def replay_consumer_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Per session and window of its own length: count, and the first message's text, JSON, score and age."""
    sessions = read_sessions(spark, tables).where(F.col("window_ms") >= 1).withColumn(
        "begins_at", F.when(reset_policy(F.col("offset_reset")).eqNullSafe("earliest"), None).otherwise(F.col("started_at")))
    # Window lengths are settings, of which there are a few.
    lengths = [r.window_ms for r in sessions.select("window_ms").distinct().collect()]
    panes = cut_panes(read_rows(read_log(spark, tables)), sessions, math.gcd(*lengths) or 1)
    reading = sessions.select("session_id", "begins_at", "stopped_at", "window_ms", "score_factor",
                              F.explode(topic_names(F.col("topics"))).alias("topic"))
    at = F.col("first.timestamp")
    read = panes.join(reading, "topic").where(
        (F.col("begins_at").isNull() | (at >= F.col("begins_at"))) & (F.col("stopped_at").isNull() | (at < F.col("stopped_at"))))
    window_start = F.col("window_start_ms") - F.pmod("window_start_ms", "window_ms")
    windows = read.groupBy("session_id", "window_ms", "score_factor", window_start.alias("window_start_ms")) \
        .agg(F.sum("message_count").alias("message_count"), F.min("first").alias("first"))
    return report_columns(windows, F.col("window_ms"), ["session_id"], F.col("score_factor")).select("session_id", *REPORT_COLUMNS)


# Reference statement in DuckDB SQL over the tables, for tests.
REPLAY_CONSUMER_SESSIONS_SQL = with_verdicts(f"""
, s AS (SELECT session_id, window_ms, score_factor, stopped_at,
               CASE WHEN coalesce(lower(trim(offset_reset)), '') NOT IN ('earliest', 'smallest') THEN started_at END AS begins_at,
               unnest(list_distinct(list_transform(string_split(topics, ','), lambda t: trim(t)))) AS topic
        FROM consumer_sessions WHERE window_ms >= 1),
v AS (SELECT s.*, d."partition", d."offset", d."timestamp", d.raw, d.message, d.uid,
             CAST(floor(epoch_us(d."timestamp") / 1000) AS BIGINT) AS ms
      FROM s JOIN verdicts d ON d.topic = s.topic AND d.reason IS NULL AND (begins_at IS NULL OR d."timestamp" >= begins_at)
                                AND (stopped_at IS NULL OR d."timestamp" < stopped_at)),
w AS (SELECT *, ms - ((ms % window_ms) + window_ms) % window_ms AS window_start_ms FROM v),
o AS (SELECT *, count(*) OVER (PARTITION BY session_id, window_start_ms) AS n,
             row_number() OVER (PARTITION BY session_id, window_start_ms ORDER BY "timestamp", topic, "partition", "offset") AS i
      FROM w)
SELECT session_id, window_start_ms, window_ms AS expected_ms, n AS message_count, raw AS first_raw,
       {canonical_sql("message", "uid")} AS first_json, {score_sql("uid", 1)} * score_factor AS first_score,
       window_start_ms + window_ms - ms AS first_age_ms
FROM o WHERE i = 1""")
