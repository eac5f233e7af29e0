"""How long messages took from being sent to being committed as processed.

A record is done for a consumer group at the earliest commit of the group on its partition that lies above its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import reuse
from tidemark.functions.timebuckets import HOUR_MS, bucket_start_ms
from tidemark.operators.commits import POSITION_KEY, usable_commits
from tidemark.operators.ranks import exact_percentiles
from tidemark.operators.sequences import DEFAULT_BLOCK, with_least_from_here
from tidemark.plans.consumption import READS_SQL, session_reads
from tidemark.sources.tables import read_commits, read_log, read_sessions

PART = ["topic", "partition"]


def covered_ranges(reads: DataFrame) -> DataFrame:
    """The offsets that any session of a group read, as ranges ``lo`` up to, not including, ``hi`` that don't overlap.

    ``reads`` holds a row per session and partition.
    """
    by_start = Window.partitionBy(*POSITION_KEY).orderBy("lo", "hi")
    reached = F.max("hi").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = (reached.isNull() | (F.col("lo") > reached)).cast("int")
    merged = reads.withColumn("_new", starts).withColumn("_range", F.sum("_new").over(by_start))
    return merged.groupBy(*POSITION_KEY, "_range").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("_range")


def completion_times(records: DataFrame, reads: DataFrame, commits: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """group_id, topic, partition, timestamp and ``done_at`` of each record, once for every group that read it.

    The commits are merged into the records by offset, and a running minimum from the partition's end gives each record
    the earliest commit above it; no record is paired with the commits.
    """
    ranges = covered_ranges(reads)
    read = records.join(ranges, PART).where((F.col("offset") >= F.col("lo")) & (F.col("offset") < F.col("hi")))
    # A commit covers the offsets below it: it stands after the record just before it.
    rows = read.select(*POSITION_KEY, "offset", "timestamp", F.lit(0).alias("_tie")).unionByName(
        commits.select(*POSITION_KEY, (F.col("committed_offset") - 1).alias("offset"), "committed_at", F.lit(1).alias("_tie")),
        allowMissingColumns=True)
    done = with_least_from_here(rows, POSITION_KEY, "offset", "committed_at", "done_at", "_tie", block_size)
    return done.where(F.col("_tie") == 0).select(*POSITION_KEY, "timestamp", "done_at")


def end_to_end_latency(spark: SparkSession, tables: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per consumer group, topic and hour of sending: records done and the median, 99th percentile and longest latency.

    Latencies are whole milliseconds, rounded down; a record whose clock ran ahead has a negative one.
    """
    records = reuse(spark, read_log(spark, tables).select(*PART, "offset", "timestamp").distinct())
    sessions = read_sessions(spark, tables)
    commits = reuse(spark, usable_commits(read_commits(spark, tables)).join(sessions, "session_id", "left_semi"))
    done = completion_times(records, session_reads(records, commits, sessions), commits, block_size)
    micros = F.unix_micros("done_at") - F.unix_micros("timestamp")
    latencies = done.select("group_id", "topic", bucket_start_ms(F.col("timestamp"), HOUR_MS).alias("hour_start_ms"),
                            ((micros - F.pmod(micros, F.lit(1000))) / 1000).cast("bigint").alias("ms"))
    return exact_percentiles(latencies, ["group_id", "topic", "hour_start_ms"], "ms",
                             {"p50_ms": 50, "p99_ms": 99, "max_ms": 100}, "records")


# Reference statement in DuckDB SQL over the tables, for tests.
END_TO_END_LATENCY_SQL = READS_SQL + """
, done AS (SELECT k.group_id, k.topic, r."timestamp", min(c.committed_at) AS done_at
           FROM reads k JOIN r ON k.topic = r.topic AND k."partition" = r."partition" AND k."offset" = r."offset"
           JOIN c ON c.group_id = k.group_id AND c.topic = k.topic AND c."partition" = k."partition"
                 AND c.committed_offset > k."offset"
           GROUP BY k.group_id, k.topic, k."partition", k."offset", r."timestamp"),
l AS (SELECT group_id, topic, CAST(floor(epoch_us("timestamp") / 3600000000) AS BIGINT) * 3600000 AS hour_start_ms,
             CAST(floor((epoch_us(done_at) - epoch_us("timestamp")) / 1000) AS BIGINT) AS ms FROM done),
o AS (SELECT *, row_number() OVER (PARTITION BY group_id, topic, hour_start_ms ORDER BY ms) AS i,
             count(*) OVER (PARTITION BY group_id, topic, hour_start_ms) AS n FROM l)
SELECT group_id, topic, hour_start_ms, count(*) AS records, max(ms) FILTER (WHERE i = (50 * n + 99) // 100) AS p50_ms,
       max(ms) FILTER (WHERE i = (99 * n + 99) // 100) AS p99_ms, max(ms) AS max_ms
FROM o GROUP BY ALL"""
