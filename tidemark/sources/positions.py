"""Where a consumer starts reading each partition of a log.

* From a point in time (a consumer that starts at the newest records): the
  least offset whose timestamp is at or after the time. Later offsets are read
  even when their timestamps are earlier (late records).
* From a consumer group's committed positions: the committed offset is the next
  one to read; partitions without a position are read from their first record.

Both are one aggregate per partition; the result has one small row per
partition and is joined back to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.commits import latest_positions


def start_offsets_at(log: DataFrame, start) -> DataFrame:
    """(topic, partition, start_offset) of partitions holding a record at or after ``start``."""
    # A plain filter, so that the time bound reaches the Parquet scan as a pushed filter.
    return (log.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
            .groupBy("topic", "partition").agg(F.min("offset").alias("start_offset")))


def live_start_offsets(log: DataFrame, since: str | None = None) -> DataFrame:
    """(topic, partition, start_offset) of every partition: its first record at or after ``since``, or else its end."""
    stamped = F.when(F.col("timestamp") >= F.lit(since).cast("timestamp"), F.col("offset"))
    return (log.groupBy("topic", "partition")
            .agg(F.coalesce(F.min(stamped), F.max("offset") + 1).alias("start_offset")))


def read_from(log: DataFrame, starts: DataFrame, default_start: bool = False) -> DataFrame:
    """Records at or above their partition's ``start_offset``.

    Partitions missing from ``starts`` are read whole when ``default_start``,
    and skipped otherwise.
    """
    how = "left" if default_start else "inner"
    joined = log.join(starts, ["topic", "partition"], how)
    keep = F.col("offset") >= F.col("start_offset")
    if default_start:
        keep = F.col("start_offset").isNull() | keep
    return joined.where(keep).drop("start_offset")


def group_start_offsets(commits: DataFrame, group: str) -> DataFrame:
    """(topic, partition, start_offset) from the group's latest usable commits (case-sensitive group)."""
    return (latest_positions(commits, group)
            .select("topic", "partition", F.col("committed_offset").alias("start_offset")))


def end_positions(records: DataFrame, group: str) -> DataFrame:
    """The positions to commit after reading ``records``: one past the greatest offset per partition."""
    return (records.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("committed_offset"))
            .select(F.lit(group).alias("group_id"), "topic", "partition", "committed_offset"))
