"""Per-uid jobs: traffic shares, first and last messages, shapes, activity sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import reuse
from tidemark.functions.timebuckets import HOUR_MS, bucket_start_ms
from tidemark.functions.uids import uid_shape
from tidemark.operators.records import valid_records, valid_rows
from tidemark.operators.windows import FIRST_ORDER
from tidemark.plans.verdict_sql import bucket_sql, with_verdicts
from tidemark.sources.tables import read_log

KEY = ["topic", "partition", "offset"]


def _valid(spark, tables, extra):
    return valid_records(read_log(spark, tables), KEY + extra)


def uid_message_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid messages per uid, its share of all valid messages, and its topic count."""
    records = _valid(spark, tables, ["uid"])
    per_uid = reuse(spark, records.groupBy("uid", "topic").agg(F.count(F.lit(1)).alias("n"))
                    .groupBy("uid").agg(F.sum("n").cast("bigint").alias("messages"),
                                        F.count(F.lit(1)).alias("topics")))
    total = per_uid.agg(F.sum("messages")).scalar()
    return per_uid.select("uid", "messages", (F.col("messages") / total).alias("share"), "topics")


def uid_first_last(spark: SparkSession, tables: str) -> DataFrame:
    """Each uid's first and last valid message by (timestamp, topic, partition, offset)."""
    records = valid_rows(read_log(spark, tables), ["topic", "partition", "offset", "timestamp", "message", "uid"])
    order = F.struct(*[F.col(c) for c in FIRST_ORDER])
    row = F.struct("message", "timestamp")
    return (records.groupBy("uid")
            .agg(F.min_by(row, order).alias("first"), F.max_by(row, order).alias("last"))
            .select("uid", F.col("first.message").alias("first_message"), F.col("first.timestamp").alias("first_ts"),
                    F.col("last.message").alias("last_message"), F.col("last.timestamp").alias("last_ts")))


def top_uids_per_hour(spark: SparkSession, tables: str, top: int = 3) -> DataFrame:
    """The ``top`` busiest uids of each UTC hour; ties go to the lesser uid by UTF-8 bytes."""
    records = _valid(spark, tables, ["timestamp", "uid"])
    counts = (records.groupBy(bucket_start_ms(F.col("timestamp"), HOUR_MS).alias("hour_start_ms"), "uid")
              .agg(F.count(F.lit(1)).alias("messages")))
    # Spark compares strings by their UTF-8 bytes.
    rank = F.row_number().over(Window.partitionBy("hour_start_ms").orderBy(F.desc("messages"), F.asc("uid")))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("hour_start_ms", F.col("rank").cast("int"), "uid", "messages"))


def uid_shape_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Valid records and distinct uids per uid shape."""
    records = _valid(spark, tables, ["uid"])
    per_uid = records.groupBy("uid").agg(F.count(F.lit(1)).alias("n"))
    return (per_uid.groupBy(uid_shape(F.col("uid")).alias("shape"))
            .agg(F.sum("n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("distinct_uids")))


def approx_distinct_uids_per_hour(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Per hour: exact valid messages and a HyperLogLog estimate of distinct uids."""
    records = _valid(spark, tables, ["timestamp", "uid"])
    return (records.groupBy(bucket_start_ms(F.col("timestamp"), HOUR_MS).alias("hour_start_ms"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct("uid", rsd).alias("distinct_uids")))


def approx_heavy_uids(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Uids sending at least ``share`` of all valid messages, with their counts.

    Counting per uid is a hash aggregate with a map-side partial count, which
    costs one row per uid and task; the counts are therefore exact, well
    inside the tolerance of a sketch.
    """
    per_uid = reuse(spark, _valid(spark, tables, ["uid"]).groupBy("uid").agg(F.count(F.lit(1)).alias("messages")))
    total = per_uid.agg(F.sum("messages")).scalar()
    return per_uid.where(F.col("messages") >= F.lit(share) * total)


def uid_activity_sessions(spark: SparkSession, tables: str, idle_seconds: int = 300) -> DataFrame:
    """Each uid's valid messages grouped into sessions split by ``idle_seconds`` of silence.

    Records are first reduced to one row per uid and idle-length time bucket:
    two records in one bucket are less than the idle time apart, so sessions can
    only split between buckets. Only the bucket rows, at most one per uid and
    bucket, are ordered per uid.
    """
    idle_us = idle_seconds * 1_000_000
    records = _valid(spark, tables, ["timestamp", "uid"])
    us = F.unix_micros(F.col("timestamp"))
    buckets = (records.groupBy("uid", F.floor(us / F.lit(idle_us)).alias("bucket"))
               .agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"),
                    F.count(F.lit(1)).alias("n")))
    by_uid = Window.partitionBy("uid").orderBy("bucket")
    gap = F.unix_micros(F.col("lo")) - F.unix_micros(F.lag("hi").over(by_uid))
    starts = buckets.withColumn("is_start", gap.isNull() | (gap >= idle_us))
    running = by_uid.rowsBetween(Window.unboundedPreceding, 0)
    sessions = starts.withColumn("session_start", F.max(F.when(F.col("is_start"), F.col("lo"))).over(running))
    return (sessions.groupBy("uid", "session_start")
            .agg(F.max("hi").alias("last_ts"), F.sum("n").cast("bigint").alias("messages")))


# Reference statements in DuckDB SQL over the log table, for tests.
UID_MESSAGE_COUNTS_SQL = with_verdicts("""
SELECT uid, count(*) AS messages, count(*) / (SELECT count(*) FROM verdicts WHERE reason IS NULL) AS share,
       count(DISTINCT topic) AS topics
FROM verdicts WHERE reason IS NULL GROUP BY uid""")
UID_FIRST_LAST_SQL = with_verdicts("""
, r AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY "timestamp", topic, "partition", "offset") AS rf,
               row_number() OVER (PARTITION BY uid ORDER BY "timestamp" DESC, topic DESC, "partition" DESC,
                                  "offset" DESC) AS rl
        FROM verdicts WHERE reason IS NULL)
SELECT f.uid, f.message AS first_message, f."timestamp" AS first_ts, l.message AS last_message, l."timestamp" AS last_ts
FROM r f JOIN r l ON f.uid = l.uid AND f.rf = 1 AND l.rl = 1""")
TOP_UIDS_PER_HOUR_SQL = with_verdicts(f"""
, c AS (SELECT {bucket_sql(3_600_000)} AS hour_start_ms, uid, count(*) AS messages
        FROM verdicts WHERE reason IS NULL GROUP BY ALL)
SELECT hour_start_ms, CAST(rk AS INTEGER) AS rank, uid, messages FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start_ms ORDER BY messages DESC, encode(uid)) AS rk FROM c)
WHERE rk <= 3""")
UID_SHAPE_AUDIT_SQL = with_verdicts("""
, s AS (SELECT uid, regexp_replace(uid, '^[ \\t\\n\\x0b\\f\\r]+|[ \\t\\n\\x0b\\f\\r]+$', '', 'g') AS bare
        FROM verdicts WHERE reason IS NULL)
SELECT CASE WHEN regexp_full_match(uid, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'uuid'
            WHEN regexp_full_match(lower(uid), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
              THEN 'uuid_upper'
            WHEN regexp_full_match(lower(bare), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
              THEN 'padded'
            WHEN uid = '' THEN 'empty' ELSE 'other' END AS shape,
       count(*) AS records, count(DISTINCT uid) AS distinct_uids
FROM s GROUP BY 1""")
APPROX_HEAVY_UIDS_SQL = with_verdicts("""
SELECT uid, count(*) AS messages FROM verdicts WHERE reason IS NULL GROUP BY uid
HAVING count(*) >= 0.01 * (SELECT count(*) FROM verdicts WHERE reason IS NULL)""")
UID_ACTIVITY_SESSIONS_SQL = with_verdicts("""
, g AS (SELECT uid, "timestamp",
               CASE WHEN lag("timestamp") OVER w IS NULL
                      OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) >= 300000000 THEN 1 ELSE 0 END AS st
        FROM verdicts WHERE reason IS NULL WINDOW w AS (PARTITION BY uid ORDER BY "timestamp"))
, s AS (SELECT *, sum(st) OVER (PARTITION BY uid ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS sn FROM g)
SELECT uid, min("timestamp") AS session_start, max("timestamp") AS last_ts, count(*) AS messages
FROM s GROUP BY uid, sn""")
