"""Split a log into micro-batches of at most a fixed number of records.

This is the batch plan a rate-limited reader follows (Kafka's
``maxOffsetsPerTrigger``): batches are consecutive, none is empty, none holds
more than ``cap`` records, and within a partition later offsets never go to an
earlier batch. Records are numbered in (topic, partition, offset) order and the
number divided by ``cap`` is the batch.

The numbering is computed without a global sort, from running totals in levels: the records before a record in its
offset block, those in the blocks before it in its partition, and those in the partitions before it. So a task orders the
records of one block, the block counts of one partition, or one count per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sequences import DEFAULT_BLOCK, with_sums_before

PART = ["topic", "partition"]


def number_in_partition(records: DataFrame, alias: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``alias``: 0-based position of each record in its topic partition, by offset."""
    counted = with_sums_before(records.withColumn("_one", F.lit(1)), PART, "offset", {alias: "_one"}, block_size=block_size)
    return counted.drop("_one")


def number_records(records: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``seq``: 0-based position of each record in (topic, partition, offset) order."""
    before = Window.orderBy(*PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = records.groupBy(*PART).agg(F.count(F.lit(1)).alias("_n")) \
        .select(*PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (number_in_partition(records, "_place", block_size).join(starts, PART)
            .withColumn("seq", F.col("_start") + F.col("_place")).drop("_start", "_place"))


def plan_batches(records: DataFrame, cap: int, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``batch_id``: the micro-batch that reads each record, at most ``cap`` records per batch."""
    if cap < 1:
        raise ValueError("cap must be at least 1")
    numbered = number_records(records, block_size)
    return numbered.withColumn("batch_id", F.floor(F.col("seq") / F.lit(cap)).cast("bigint")).drop("seq")
