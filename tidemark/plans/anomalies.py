"""Jobs that look for unusual traffic: rate jumps, arrival gaps, producer restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import reuse
from tidemark.functions.timebuckets import MINUTE_MS, bucket_start_ms
from tidemark.operators.records import valid_records
from tidemark.operators.sequences import DEFAULT_BLOCK, offset_block, with_previous
from tidemark.plans.verdict_sql import bucket_sql, with_verdicts
from tidemark.sources.tables import read_log

KEY = ["topic", "partition", "offset"]


# Squares of counts outgrow 64 bits in a busy minute.
_EXACT = "decimal(18,0)"


def rate_anomaly_minutes(spark: SparkSession, tables: str, history: int = 60, threshold: float = 3.0) -> DataFrame:
    """Minutes whose valid-message count is more than ``threshold`` deviations from the previous ``history`` minutes.

    Each minute's count is sent to the ``history`` minutes that follow it, so
    a minute's baseline is a sum over rows addressed to it; minutes without
    records contribute nothing, which is the 0 they count as.
    """
    records = valid_records(read_log(spark, tables), KEY + ["timestamp"])
    counts = reuse(spark, records.groupBy(bucket_start_ms(F.col("timestamp"), MINUTE_MS).alias("window_start_ms"))
                   .agg(F.count(F.lit(1)).alias("messages")))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(history)))
    spread = (counts.select(ahead.alias("k"), "window_start_ms", "messages")
              .groupBy((F.col("window_start_ms") + F.col("k") * MINUTE_MS).alias("window_start_ms"))
              .agg(F.sum("messages").alias("s1"), F.sum(F.col("messages").cast(_EXACT) * F.col("messages").cast(_EXACT)).alias("s2")))
    # Population variance from integer sums: (h*s2 - s1^2) / h^2, exact until the final division.
    scaled_var = F.col("s2") * history - F.col("s1").cast(_EXACT) * F.col("s1").cast(_EXACT)
    mean = F.col("s1") / F.lit(float(history))
    std = F.sqrt(scaled_var.cast("double")) / F.lit(float(history))
    return (counts.join(spread, "window_start_ms")
            .where(scaled_var > 0)
            .select("window_start_ms", "messages", mean.alias("baseline_mean"), std.alias("baseline_std"))
            .withColumn("z", (F.col("messages") - F.col("baseline_mean")) / F.col("baseline_std"))
            .where(F.abs("z") > threshold))


def approx_interarrival_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000,
                                  block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per topic partition: number of arrival gaps by offset order, and their approximate median and 99th percentile.

    Copies stay in until each row has met its predecessor; a copy is told by its equal offset.
    """
    records = read_log(spark, tables).select(*KEY, "timestamp")
    arrival = F.struct("offset", F.unix_micros("timestamp").alias("us"))
    paired = with_previous(records, ["topic", "partition"], ["offset"], arrival, "prev", offset_block("offset", block_size))
    gap_ms = F.floor((F.unix_micros("timestamp") - F.col("prev.us")) / F.lit(1000)).cast("bigint")
    q = F.percentile_approx("gap_ms", [0.5, 0.99], accuracy)
    return (paired.where(F.col("prev.offset") < F.col("offset")).withColumn("gap_ms", gap_ms)
            .groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("gaps"), q.alias("q"))
            .select("topic", "partition", "gaps", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p99_ms")))


def producer_run_segments(spark: SparkSession, tables: str, bucket_ms: int = MINUTE_MS) -> DataFrame:
    """Producer runs of each topic: a run starts at a valid message numbered 1 and lasts until the next one.

    Each valid record belongs to the latest run start at or before its
    timestamp. Per run: start and end time, records, distinct uids (its pool),
    and the highest message number seen. Records before the first start form a
    run with a null ``run_start``.

    Starts are few, records many: records are summarised per minute bucket to
    find the run in force at each bucket's start, and only starts inside a
    record's own bucket are compared with it, from a small array per bucket.
    """
    records = valid_records(read_log(spark, tables), KEY + ["timestamp", "message", "uid"])
    records = reuse(spark, records.withColumn("_b", F.floor(F.unix_millis("timestamp") / F.lit(bucket_ms)).cast("bigint")))
    starts = records.where(F.col("message") == 1).select("topic", "_b", F.col("timestamp").alias("start"))
    in_bucket = starts.groupBy("topic", "_b").agg(F.array_sort(F.collect_set("start")).alias("_starts"))
    buckets = records.select("topic", "_b").distinct()
    timeline = (buckets.select("topic", "_b", F.lit(None).cast("timestamp").alias("start"), F.lit(0).alias("_kind"))
                .unionByName(starts.select("topic", "_b", "start", F.lit(1).alias("_kind"))))
    # A bucket's own row comes before its starts, so it carries the run of the buckets before it.
    before = Window.partitionBy("topic").orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    carried = (timeline.withColumn("_carry", F.max("start").over(before)).where(F.col("_kind") == 0)
               .select("topic", "_b", "_carry"))
    assigned = (records.join(carried, ["topic", "_b"]).join(in_bucket, ["topic", "_b"], "left")
                .withColumn("_own", F.array_max(F.filter(F.coalesce("_starts", F.array().cast("array<timestamp>")),
                                                         lambda s: s <= F.col("timestamp"))))
                .withColumn("run_start", F.coalesce("_own", "_carry")))
    per_uid = (assigned.groupBy("topic", "run_start", "uid")
               .agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"),
                    F.count(F.lit(1)).alias("n"), F.max("message").alias("top")))
    return (per_uid.groupBy("topic", "run_start")
            .agg(F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"),
                 F.sum("n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("distinct_uids"),
                 F.max("top").alias("max_message")))


# Reference statements in DuckDB SQL over the log table, for tests.
RATE_ANOMALY_MINUTES_SQL = with_verdicts(f"""
, c AS (SELECT {bucket_sql(60_000)} AS m, count(*) AS n FROM verdicts WHERE reason IS NULL GROUP BY 1),
b AS (SELECT c.m, c.n, CAST(coalesce(sum(p.n), 0) AS DOUBLE) AS s1, CAST(coalesce(sum(p.n * p.n), 0) AS DOUBLE) AS s2
      FROM c LEFT JOIN c p ON p.m >= c.m - 3600000 AND p.m < c.m GROUP BY c.m, c.n),
z AS (SELECT m AS window_start_ms, n AS messages, s1 / 60 AS baseline_mean, sqrt(60 * s2 - s1 * s1) / 60 AS baseline_std
      FROM b WHERE 60 * s2 - s1 * s1 > 0)
SELECT *, (messages - baseline_mean) / baseline_std AS z FROM z
WHERE abs((messages - baseline_mean) / baseline_std) > 3""")

PRODUCER_RUN_SEGMENTS_SQL = with_verdicts("""
, v AS (SELECT * FROM verdicts WHERE reason IS NULL),
s AS (SELECT DISTINCT topic, "timestamp" AS run_start FROM v WHERE message = 1),
a AS (SELECT v.*, s.run_start FROM v ASOF LEFT JOIN s ON v.topic = s.topic AND v."timestamp" >= s.run_start)
SELECT topic, run_start, min("timestamp") AS first_ts, max("timestamp") AS last_ts, count(*) AS records,
       count(DISTINCT uid) AS distinct_uids, max(message) AS max_message
FROM a GROUP BY topic, run_start""")
