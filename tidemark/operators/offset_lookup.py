"""Offset lookups per log partition, for many consumers at once.

Two questions that a consumer's start and stop times raise:

* :func:`first_offset_at_or_after`: the least offset whose timestamp is at or after a time;
* :func:`count_below`: how many records, and valid ones, lie below an offset.

The times or offsets asked for are merged into the records and sorted with them, and a running minimum or count gives
the answer at their place. So nothing that is asked is ever paired with records, and the work is one pass over the
records in blocks (:mod:`tidemark.operators.sequences`), however many consumers ask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sequences import DEFAULT_BLOCK, with_least_from_here, with_sums_before

MINUTE_US = 60_000_000
PART = ["topic", "partition"]
# Stands for "to the end" where an offset may be null.
LAST_OFFSET = (1 << 63) - 1


def first_offset_at_or_after(records: DataFrame, requests: DataFrame) -> DataFrame:
    """(req_id, topic, partition, offset_at) for each request and partition of its topic.

    ``records``: distinct (topic, partition, offset, timestamp). ``requests``:
    (req_id, topic, at). ``offset_at`` is null when no record qualifies.
    """
    asked = requests.join(records.select(*PART).distinct(), "topic")
    # A request stands before the records of its very time, which qualify.
    rows = records.select(*PART, F.unix_micros("timestamp").alias("_at"), F.lit(1).alias("_tie"), "offset").unionByName(
        asked.select(*PART, F.unix_micros("at").alias("_at"), F.lit(0).alias("_tie"), "req_id"), allowMissingColumns=True)
    found = with_least_from_here(rows, PART, "_at", "offset", "offset_at", "_tie", MINUTE_US)
    return found.where(F.col("_tie") == 0).select("req_id", *PART, "offset_at")


def count_below(records: DataFrame, bounds: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """(bound_id, topic, partition, records_below, valid_below) for each (bound_id, topic, partition, below).

    ``records``: distinct (topic, partition, offset, valid). A null ``below``
    counts the whole partition.
    """
    rows = records.select(*PART, "offset", F.lit(1).alias("_one"), F.col("valid").cast("int").alias("_valid")).unionByName(
        bounds.select(*PART, F.coalesce("below", F.lit(LAST_OFFSET)).alias("offset"), F.lit(0).alias("_one"),
                      F.lit(0).alias("_valid"), "bound_id"), allowMissingColumns=True)
    counted = with_sums_before(rows, PART, "offset", {"records_below": "_one", "valid_below": "_valid"}, "_one", block_size)
    return counted.where(F.col("_one") == 0).select("bound_id", *PART, "records_below", "valid_below")
