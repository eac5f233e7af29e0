"""What consumer groups did with the records of the log: read once, read again, skipped, or still to read.

A committing session read a partition from its start up to its greatest committed
offset. It started at its group's latest position from before the session; without
one, at the partition's first record or at the first record stamped at or after the
session's start, by its start policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import reuse
from tidemark.operators.commits import POSITION_KEY, usable_commits
from tidemark.operators.offset_lookup import count_below, first_offset_at_or_after
from tidemark.sources.tables import read_commits, read_log, read_sessions

PART = ["topic", "partition"]


def positions_before(commits: DataFrame, readers: DataFrame) -> DataFrame:
    """``readers`` with ``position``: their group's latest commit on the partition before ``started_at``, or null.

    A commit is numbered by how many of the partition's session starts it follows, so that only one row per start
    has to be ordered, however many commits a group made.
    """
    starts = readers.groupBy(*POSITION_KEY).agg(F.array_sort(F.collect_set("started_at")).alias("_starts"))
    after = F.size(F.filter("_starts", lambda s: s <= F.col("committed_at")))
    latest = F.max(F.struct("committed_at", "committed_offset"))
    per_start = commits.join(starts, POSITION_KEY).groupBy(*POSITION_KEY, after.alias("_i")).agg(latest.alias("_last"))
    numbered = readers.join(starts, POSITION_KEY) \
        .withColumn("_i", (F.array_position("_starts", F.col("started_at")) - 1).cast("int")).drop("_starts")
    # Commits before start i follow i starts at most; they come first in the order.
    rows = per_start.withColumn("_kind", F.lit(0)).unionByName(numbered.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
    so_far = Window.partitionBy(*POSITION_KEY).orderBy("_i", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("position", F.max("_last").over(so_far)["committed_offset"])
            .where(F.col("_kind") == 1).select(*readers.columns, "position"))


def session_reads(records: DataFrame, commits: DataFrame, sessions: DataFrame) -> DataFrame:
    """The offsets that each session read of a partition: from ``lo`` up to, not including, ``hi``."""
    readers = (commits.groupBy(*POSITION_KEY, "session_id").agg(F.max("committed_offset").alias("hi"))
               .join(sessions.select("session_id", "started_at", "offset_reset"), "session_id"))
    requests = readers.select(F.col("session_id").cast("string").alias("req_id"), "topic", F.col("started_at").alias("at"))
    newest = (first_offset_at_or_after(records, requests.distinct())
              .select(F.col("req_id").cast("bigint").alias("session_id"), *PART, "offset_at"))
    oldest = records.groupBy(*PART).agg(F.min("offset").alias("_oldest"))
    from_oldest = F.lower(F.trim("offset_reset")).isin("earliest", "smallest")
    return (positions_before(commits, readers)
            .join(newest, ["session_id", *PART], "left").join(oldest, PART, "left")
            .withColumn("lo", F.coalesce("position", F.when(from_oldest, F.col("_oldest")).otherwise(F.col("offset_at"))))
            .where(F.col("lo") < F.col("hi")).select(*POSITION_KEY, "session_id", "lo", "hi"))


def group_consumption_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per group and partition: its records, and how many were read once, read again, skipped or are pending.

    No record is paired with the sessions that read it. Where a session's range starts or ends, the number of
    sessions reading changes; the records below each such offset, added and taken off, give the counts.
    """
    records = reuse(spark, read_log(spark, tables).select(*PART, "offset", "timestamp").distinct())
    sessions = read_sessions(spark, tables)
    commits = reuse(spark, usable_commits(read_commits(spark, tables)).join(sessions, "session_id", "left_semi"))
    reads = session_reads(records, commits, sessions)
    edges = (reads.select(*POSITION_KEY, F.explode(F.array(
        F.struct(F.col("lo").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("hi").alias("at"), F.lit(-1).alias("step")))).alias("e"))
        .groupBy(*POSITION_KEY, F.col("e.at").alias("at")).agg(F.sum("e.step").alias("step")))
    after = F.sum("step").over(Window.partitionBy(*POSITION_KEY).orderBy("at"))
    before = F.col("_after") - F.col("step")
    edges = edges.withColumn("_after", after).select(
        *POSITION_KEY, "at",
        ((before == 1).cast("int") - (F.col("_after") == 1).cast("int")).alias("once"),
        ((before > 1).cast("int") - (F.col("_after") > 1).cast("int")).alias("again"), F.lit(0).alias("passed"))
    ends = commits.groupBy(*POSITION_KEY).agg(F.max("committed_offset").alias("at")) \
        .select(*POSITION_KEY, "at", F.lit(0).alias("once"), F.lit(0).alias("again"), F.lit(1).alias("passed"))
    edges = reuse(spark, edges.unionByName(ends))
    bounds = edges.select(*PART, F.col("at").alias("below"), F.col("at").cast("string").alias("bound_id")).distinct()
    below = count_below(records.withColumn("valid", F.lit(True)), bounds) \
        .select(*PART, F.col("bound_id").cast("bigint").alias("at"), "records_below")

    def total(sign: str):
        return F.sum(F.col(sign) * F.col("records_below")).cast("bigint").alias(sign)

    counts = edges.join(below, [*PART, "at"]).groupBy(*POSITION_KEY).agg(total("once"), total("again"), total("passed"))
    sizes = records.groupBy(*PART).agg(F.count(F.lit(1)).alias("records"))
    size = F.coalesce("records", F.lit(0))
    return counts.join(sizes, PART, "left").select(
        *POSITION_KEY, size.alias("records"), F.col("once").alias("read_once"), F.col("again").alias("read_again"),
        (F.col("passed") - F.col("once") - F.col("again")).alias("skipped"), (size - F.col("passed")).alias("pending"))


# Reference statements in DuckDB SQL over the tables, for tests. The first gives the sessions that read each offset.
READS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records),
c AS (SELECT DISTINCT o.group_id, o.topic, o."partition", o.session_id, o.committed_offset, o.committed_at,
             s.started_at, lower(trim(s.offset_reset)) IN ('earliest', 'smallest') AS oldest
      FROM offset_commits o JOIN consumer_sessions s ON o.session_id = s.session_id WHERE o.committed_offset <> -1),
s AS (SELECT group_id, topic, "partition", session_id, started_at, oldest, max(committed_offset) AS hi
      FROM c GROUP BY ALL),
prior AS (SELECT s.group_id, s.topic, s."partition", s.session_id, c.committed_offset AS lo,
                 row_number() OVER (PARTITION BY s.group_id, s.topic, s."partition", s.session_id
                                    ORDER BY c.committed_at DESC, c.committed_offset DESC) AS rn
          FROM s JOIN c ON s.group_id = c.group_id AND s.topic = c.topic AND s."partition" = c."partition"
                       AND c.committed_at < s.started_at),
fresh AS (SELECT s.group_id, s.topic, s."partition", s.session_id, min(r."offset") AS lo
          FROM s JOIN r ON s.topic = r.topic AND s."partition" = r."partition"
                       AND (coalesce(s.oldest, false) OR r."timestamp" >= s.started_at) GROUP BY ALL),
ranges AS (SELECT s.*, coalesce(p.lo, f.lo) AS lo FROM s
           LEFT JOIN (SELECT * FROM prior WHERE rn = 1) p USING (group_id, topic, "partition", session_id)
           LEFT JOIN fresh f USING (group_id, topic, "partition", session_id)),
reads AS (SELECT g.group_id, r.topic, r."partition", r."offset", count(*) AS n
          FROM ranges g JOIN r ON g.topic = r.topic AND g."partition" = r."partition"
                              AND r."offset" >= g.lo AND r."offset" < g.hi GROUP BY ALL)"""
GROUP_CONSUMPTION_AUDIT_SQL = READS_SQL + """
, g AS (SELECT group_id, topic, "partition", max(committed_offset) AS top FROM c GROUP BY ALL)
SELECT g.group_id, g.topic, g."partition", count(r."offset") AS records, count(*) FILTER (WHERE n = 1) AS read_once,
       count(*) FILTER (WHERE n > 1) AS read_again,
       count(*) FILTER (WHERE n IS NULL AND r."offset" < top) AS skipped,
       count(*) FILTER (WHERE n IS NULL AND r."offset" >= top) AS pending
FROM g LEFT JOIN r ON g.topic = r.topic AND g."partition" = r."partition"
LEFT JOIN reads ON reads.group_id = g.group_id AND reads.topic = r.topic AND reads."partition" = r."partition"
               AND reads."offset" = r."offset"
GROUP BY ALL"""
